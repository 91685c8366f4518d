-- uses: tagged_payments
WITH paid AS (
    SELECT tagged_payments.*, account_ref
    FROM tagged_payments JOIN delivery_methods USING (delivery_method_id) WHERE account_ref <> ''
)
SELECT paid.payment_id, account_ref, count(*) AS known_frauds, min(other.known_at) AS first_known_at, paid.is_fraud
FROM paid JOIN paid other USING (account_ref)
WHERE other.payment_id <> paid.payment_id AND other.known_at < paid.created_at
GROUP BY ALL
