-- Reviewed pairs per window and alert, with the fraud known now and a week ago.
-- uses: reviewed_pairs, trailing_windows
SELECT time_window, alert,
    count(*) AS total_payments,
    count(*) FILTER (is_fraud) AS fraud_payments,
    count(*) FILTER (verdict_fraud OR payment_id IN (
        SELECT payment_id FROM payment_labels
        WHERE is_fraud AND coalesce(labeled_at <= TIMESTAMPTZ '2024-01-24 02:00:00+00', true))) AS fraud_before
FROM reviewed_pairs JOIN trailing_windows ON added_at >= cutoff
GROUP BY time_window, alert
