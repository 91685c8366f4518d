-- uses: reviewed_pairs
SELECT alert, added_at::DATE AS day, count(*) AS total_payments, count(*) FILTER (is_fraud) AS fraud_payments,
    round_even(10000 * fraud_payments / total_payments, 0) / 100 AS precision_pct
FROM reviewed_pairs GROUP BY alert, day
