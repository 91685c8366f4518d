-- uses: timeframes
SELECT timeframe, org_id,
    last(payment_id ORDER BY length(payment_id), payment_id) AS payment_id,
    count(DISTINCT payments.payment_id) AS qualifying_payments, max(takeover_score) AS top_score
FROM payments
JOIN decisions ON entity_id = payment_id AND takeover_score >= 0.8
JOIN timeframes ON payments.created_at BETWEEN starts AND ends AND synced_at BETWEEN starts AND ends
WHERE org_id IS NOT NULL
GROUP BY timeframe, org_id
