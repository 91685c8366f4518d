-- uses: condition_mapping
WITH lacking AS (
    SELECT *, count(DISTINCT coalesce(field, '')) OVER (PARTITION BY alert_name) AS fields_lacking
    FROM condition_mapping WHERE status = 'unmapped'
)
SELECT field, count(*) AS leaves,
    list(DISTINCT alert_name ORDER BY alert_name) AS alerts,
    count(DISTINCT alert_name) FILTER (fields_lacking = 1) AS sole_blocker_of,
    table_alias IS NOT NULL AS in_catalog, note
FROM lacking LEFT JOIN feature_catalog ON field = table_alias || '.' || column_name
GROUP BY ALL
