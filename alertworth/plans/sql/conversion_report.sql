-- uses: condition_mapping, gated_metrics
WITH coverage AS (
    SELECT alert_name,
        count(*) FILTER (status = 'mapped') AS mapped, count(*) FILTER (status = 'skipped') AS skipped,
        count(*) FILTER (status = 'flagged') AS flagged, count(*) FILTER (status = 'unmapped') AS unmapped,
        mapped > 0 AND flagged + unmapped = 0 AS fully_mappable
    FROM condition_mapping GROUP BY alert_name
), headline AS (
    SELECT alert_name, arg_max(monthly_fraud_tpv, timeframe = 'mature_90_30') AS volume
    FROM gated_metrics WHERE passes_threshold GROUP BY alert_name
)
SELECT coverage.*, volume IS NOT NULL AS escalated,
    if(escalated, row_number() OVER (PARTITION BY escalated ORDER BY fully_mappable DESC, volume DESC,
        alert_name), NULL)::INT
        AS activation_rank
FROM coverage LEFT JOIN headline USING (alert_name)
