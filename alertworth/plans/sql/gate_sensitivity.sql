-- uses: monthly_metrics, incremental_payments, timeframes
SELECT grid.timeframe, min_rate, min_tpv, max_load,
    count(DISTINCT metrics.alert_name) AS alerts_passing,
    count(DISTINCT payment_id) AS payments,
    count(DISTINCT payment_id) FILTER (is_fraud) AS fraud_payments
FROM (
    FROM timeframes, unnest([4, 8, 12, 20]) AS r(min_rate), unnest([7000, 14000, 28000]) AS t(min_tpv),
        unnest([300, 600, 6000, 600000]) AS l(max_load)
) grid
LEFT JOIN monthly_metrics metrics ON metrics.timeframe = grid.timeframe AND monthly_manual_review_load < max_load
    AND (bad_rate_pct >= min_rate OR (bad_rate_pct >= min_rate - 2 AND monthly_fraud_tpv >= min_tpv))
LEFT JOIN incremental_payments hit ON hit.alert_name = metrics.alert_name AND hit.timeframe = grid.timeframe
GROUP BY ALL
