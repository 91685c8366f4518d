SELECT payment_id, payments.created_at, min(decisions.created_at) AS first_decided_at
FROM payments LEFT JOIN decisions ON entity_id = payment_id
WHERE payments.created_at IS NOT NULL
GROUP BY payment_id, payments.created_at
HAVING coalesce(first_decided_at > payments.created_at + INTERVAL 1 HOUR, true)
