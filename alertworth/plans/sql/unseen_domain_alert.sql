-- uses: tagged_payments
WITH payees AS (
    SELECT delivery_method_id,
        lower(regexp_extract(contact_email, '@[\t-\r\x85\pZ]*([^@]*?)[\t-\r\x85\pZ]*$', 1)) AS domain,
        min(created_at) OVER (PARTITION BY domain) AS first_seen_at
    FROM delivery_methods
)
SELECT payment_id, domain, first_seen_at, is_fraud
FROM tagged_payments JOIN payees USING (delivery_method_id)
WHERE domain <> '' AND created_at >= first_seen_at AND created_at < first_seen_at + INTERVAL 168 HOUR
