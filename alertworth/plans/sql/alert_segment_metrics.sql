-- uses: incremental_payments
SELECT alert_name, timeframe,
    ['both', 'delivery_type', 'create_origin', 'total'][grouping(rail, origin) + 1] AS level,
    coalesce(rail, '(all)') AS delivery_type, coalesce(origin, '(all)') AS create_origin,
    count(*) AS manual_review_load, count(*) FILTER (is_fraud) AS fraud_count,
    coalesce(sum(amount) FILTER (is_fraud), 0)::DOUBLE AS fraud_tpv,
    round(10000 * fraud_count / manual_review_load) / 100 AS bad_rate_pct
FROM incremental_payments JOIN (
    SELECT payment_id, coalesce(delivery_type, 'unknown') AS rail, coalesce(create_origin, 'unknown')
        AS origin FROM payments
) USING (payment_id)
GROUP BY alert_name, timeframe, CUBE (rail, origin)
