-- uses: tagged_payments, first_decisions, clean_sheet, timeframes
SELECT *, fraud_payments / sum(fraud_payments) OVER (PARTITION BY timeframe, delivery_type) AS share
FROM (
    SELECT timeframe, coalesce(delivery_type, 'unknown') AS delivery_type,
        CASE
            WHEN NOT incremental THEN 'system'
            WHEN payment_id IN (SELECT payment_id FROM clean_sheet) THEN 'alert'
            WHEN entity_id IS NULL THEN 'undecided'
            ELSE 'missed'
        END AS outcome,
        count(*) AS fraud_payments, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS fraud_amount
    FROM tagged_payments payment
    JOIN timeframes ON payment.created_at BETWEEN starts AND ends
    LEFT JOIN first_decisions ON entity_id = payment_id
    WHERE is_fraud
    GROUP BY 1, 2, 3
)
