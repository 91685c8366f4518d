-- uses: tagged_payments
SELECT payment_id, org_id, created_at,
    max(created_at) OVER (
        PARTITION BY org_id ORDER BY epoch_us(created_at) RANGE BETWEEN UNBOUNDED PRECEDING
            AND 1 PRECEDING) AS previous_at,
    ((epoch_us(created_at) - epoch_us(previous_at)) // 86400000000)::INT AS idle_days, is_fraud
FROM tagged_payments WHERE org_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY idle_days >= 45
