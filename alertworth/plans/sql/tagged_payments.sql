-- Payments with whether, and since when, they are known as fraud.
-- uses: fraud_ids
SELECT payments.*, fraud_ids.payment_id IS NOT NULL AS is_fraud, known_at
FROM payments LEFT JOIN fraud_ids ON fraud_ids.payment_id = payments.payment_id
