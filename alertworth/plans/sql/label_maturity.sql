-- uses: tagged_payments
SELECT date_trunc('week', created_at)::DATE AS cohort_week, horizon_days,
    count(*) AS payments, count(*) FILTER (is_fraud) AS fraud_payments,
    count(*) FILTER (known_at <= created_at + to_hours(24 * horizon_days)) AS found,
    found / nullif(fraud_payments, 0) AS found_share,
    cohort_week + 7 + horizon_days <= DATE '2024-01-31' AS complete
FROM tagged_payments, unnest([1, 3, 7, 14, 30, 60]) AS horizons(horizon_days)
WHERE created_at IS NOT NULL
GROUP BY cohort_week, horizon_days
