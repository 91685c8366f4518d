-- uses: reviewed_pairs, trailing_windows
WITH runs AS (
    SELECT as_of
    FROM generate_series(TIMESTAMP '2024-01-01 02:00:00', TIMESTAMP '2024-01-31 02:00:00', INTERVAL 1 DAY) AS t(as_of)
    WHERE isodow(as_of) < 7
)
SELECT as_of::DATE AS run_date, time_window, alert,
    count(*) AS total_payments,
    count(*) FILTER (verdict_fraud OR EXISTS (
        FROM payment_labels label
        WHERE label.payment_id = pair.payment_id AND label.is_fraud AND coalesce(labeled_at <= as_of, true)
    )) AS fraud_payments,
    round_even(10000 * fraud_payments / total_payments, 0) / 100 AS precision_pct
FROM runs, trailing_windows, reviewed_pairs pair
WHERE added_at BETWEEN as_of - to_days(window_days) AND as_of
GROUP BY as_of, time_window, alert
