-- uses: incremental_payments
WITH caught AS (
    SELECT alert_name, timeframe, coalesce(bool_or(is_fraud), false) AS fraud,
        coalesce(max(amount) FILTER (is_fraud), 0) AS fraud_amount,
        count(*) OVER (PARTITION BY timeframe, payment_id) AS catchers
    FROM incremental_payments GROUP BY alert_name, timeframe, payment_id
)
SELECT alert_name, timeframe, count(*) AS payments, count(*) FILTER (fraud) AS fraud_payments,
    count(*) FILTER (catchers = 1) AS sole_payments, count(*) FILTER (catchers = 1 AND fraud) AS sole_fraud,
    coalesce(sum(fraud_amount) FILTER (catchers = 1), 0)::DECIMAL(28, 2) AS sole_fraud_amount,
    sum(fraud_amount / catchers) AS credited_amount
FROM caught GROUP BY ALL
