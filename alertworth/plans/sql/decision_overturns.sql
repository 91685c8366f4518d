-- uses: tagged_payments
WITH ends AS (
    SELECT is_fraud,
        coalesce(first(source ORDER BY log.created_at, decision_id), 'unknown') AS first_source,
        coalesce(first(decision ORDER BY log.created_at, decision_id), 'unknown') AS first_decision,
        coalesce(last(decision ORDER BY log.created_at, decision_id), 'unknown') AS last_decision,
        (epoch_us(max(log.created_at)) - epoch_us(min(log.created_at))) / 1e6 AS seconds
    FROM tagged_payments JOIN decisions log ON entity_id = payment_id AND log.created_at IS NOT NULL
    GROUP BY payment_id, is_fraud
)
SELECT first_source, first_decision, last_decision,
    count(*) AS payments, count(*) FILTER (is_fraud) AS fraud_payments, median(seconds) AS median_seconds
FROM ends GROUP BY ALL
