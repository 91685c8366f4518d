"""Explicit input table schemas. Schema inference is not used, so string IDs keep their type and leading zeros."""

INPUT_SCHEMAS = {
    "review_sheet": """
        payment_id string, amount decimal(18,2), payment_status string, infra_risk_status string,
        created_at timestamp, org_id string, alert_count int, alert_codes string, added_at string,
        analyst string, reviewed string, risk_status_enum string, fraud_type string, fraud_ring string,
        notes string, date_reviewed string, alert_url string, source_file string, row_no bigint""",
    "review_workbooks": "source_file string, content binary",
    "payments": """
        payment_id string, org_id bigint, amount decimal(18,2), created_at timestamp, create_origin string,
        delivery_type string, delivery_method_id bigint, scheduled_at timestamp, status string,
        partner_name string, is_financed boolean, memo string, tags array<string>, model_result string""",
    "organizations": """
        org_id bigint, company_name string, created_at timestamp, create_origin string, tax_id_type string,
        reviewed_at timestamp, risk_labels array<string>""",
    "delivery_methods": """
        delivery_method_id bigint, org_id bigint, created_at timestamp, is_verified boolean,
        routing_number string, account_ref string, contact_email string""",
    "payment_labels": """
        payment_id string, amount decimal(18,2), is_fraud boolean, is_bad boolean, labeled_at timestamp""",
    "decisions": """
        decision_id bigint, entity_id string, created_at timestamp, decision string, source string,
        code_id bigint, takeover_score double, synced_at timestamp""",
    "decision_codes": "code_id bigint, subcategory string",
    "saved_queries": "url string, name string, sql_text string",
    "alert_conditions": """
        node_id bigint, alert_name string, parent_id bigint, depth int, ordinal int, kind string,
        negated boolean, table_alias string, column_name string, sql_op string, value_json string,
        source_text string""",
    "feature_catalog": """
        table_alias string, column_name string, fact string, value_type string, status string,
        skip_values array<string>, note string""",
    "decision_rules": "rule_id bigint, entity_type string, rule_json string",
}
