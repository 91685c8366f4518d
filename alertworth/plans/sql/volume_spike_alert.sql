-- uses: tagged_payments
WITH daily AS (
    SELECT org_id, created_at::DATE AS day, count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS day_amount,
        count(*) FILTER (is_fraud) AS fraud_payments
    FROM tagged_payments WHERE org_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0 GROUP BY ALL
)
SELECT today.org_id, today.day, today.payments, today.day_amount,
    count(*)::INT AS prior_days, sum(earlier.day_amount)::DECIMAL(28, 2) AS prior_amount, today.fraud_payments
FROM daily today JOIN daily earlier ON earlier.org_id = today.org_id AND today.day - earlier.day BETWEEN 1 AND 30
GROUP BY ALL HAVING prior_days >= 3 AND today.day_amount * prior_days >= 5 * prior_amount
