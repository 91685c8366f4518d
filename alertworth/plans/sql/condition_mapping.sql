WITH judged AS (
    SELECT node_id, alert_name, table_alias || '.' || column_name AS field, fact, value_json ->> '$' AS operand,
        CASE
            WHEN status = 'skipped' THEN 'skipped'
            WHEN NOT negated AND sql_op IN ('<>', '!=') AND list_contains(skip_values, operand) THEN 'skipped'
            WHEN status IS DISTINCT FROM 'mapped' OR fact IS NULL OR coalesce(sql_op, '') NOT IN (
                '=', '<>', '!=', '<', '<=', '>', '>=', 'IN', 'NOT IN', 'IS NULL', 'IS NOT NULL',
                    'BETWEEN', 'LIKE', 'LAST_DAYS'
            ) THEN 'unmapped'
            WHEN value_type = 'timestamp' AND sql_op NOT IN ('LAST_DAYS', 'IS NULL', 'IS NOT NULL') THEN 'flagged'
            ELSE 'mapped'
        END AS verdict
    FROM alert_conditions LEFT JOIN feature_catalog USING (table_alias, column_name)
    WHERE kind = 'leaf'
)
SELECT node_id, alert_name, field, verdict AS status,
    if(verdict IN ('mapped', 'flagged'), fact, NULL) AS fact,
    if(verdict = 'flagged', try_cast(operand AS DATE) - DATE '2024-01-31', NULL)::INT AS days_offset
FROM judged
