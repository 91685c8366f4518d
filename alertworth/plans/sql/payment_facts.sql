WITH parsed AS (
    SELECT *, if(json_valid(model_result), model_result, NULL)::JSON AS model FROM payments
)
SELECT payment_id, p.org_id, amount, p.created_at, scheduled_at, p.create_origin, delivery_type, memo, tags,
    company_name, o.created_at AS org_created_at, o.create_origin AS org_create_origin, tax_id_type, risk_labels,
    dm.created_at AS dm_created_at, is_verified,
    if(length(routing_number) BETWEEN 1 AND 8, lpad(routing_number, 9, '0'), routing_number) AS routing_number,
    account_ref, contact_email,
    try_cast((model -> '$.score')::VARCHAR AS DOUBLE) AS score,
    try_cast((model -> '$.features.ip_network_score')::VARCHAR AS DOUBLE) AS ip_network_score,
    try_cast((model -> '$.features.ip_identity_score')::VARCHAR AS DOUBLE) AS ip_identity_score,
    CASE (model -> '$.features.ip_is_proxy')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS ip_is_proxy
FROM parsed p
LEFT JOIN organizations o ON o.org_id = p.org_id
LEFT JOIN delivery_methods dm USING (delivery_method_id)
