-- uses: payment_facts, fraud_ids
WITH recent AS (
    SELECT org_id, routing_number,
        bool_or(payment_id IN (SELECT payment_id FROM fraud_ids)) OVER (PARTITION BY org_id) AS is_bad
    FROM payment_facts
    WHERE org_id IS NOT NULL
        AND created_at BETWEEN TIMESTAMPTZ '2023-08-04 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 02:00:00+00'
)
SELECT routing_number, count(*) AS payments, count(DISTINCT org_id) AS organizations,
    count(DISTINCT org_id) FILTER (is_bad) AS bad_organizations,
    bad_organizations / count(DISTINCT org_id) AS bad_organization_rate
FROM recent WHERE routing_number <> '' GROUP BY routing_number
