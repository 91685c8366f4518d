-- uses: incremental_payments, broken_alerts, timeframes
SELECT alert_name, timeframe,
    if(alert_name IN (FROM broken_alerts), 'failed', 'ok') AS status,
    count(payment_id) AS manual_review_load,
    count(*) FILTER (is_fraud) AS fraud_count,
    coalesce(round(10000 * fraud_count / nullif(manual_review_load, 0)) / 100, 0) AS bad_rate_pct,
    coalesce(sum(amount) FILTER (is_fraud), 0)::DOUBLE AS fraud_tpv
FROM (SELECT DISTINCT alert_name, timeframe FROM alert_conditions, timeframes)
LEFT JOIN incremental_payments USING (alert_name, timeframe)
GROUP BY alert_name, timeframe
