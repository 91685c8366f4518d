-- uses: first_decisions, timeframes
WITH curve AS (
    SELECT DISTINCT delivery_type, payments.amount AS threshold,
        count(*) OVER at_or_above AS manual_review_load,
        count(*) FILTER (is_fraud) OVER at_or_above AS fraud_count,
        coalesce(sum(label.amount) FILTER (is_fraud) OVER at_or_above, 0)::DOUBLE AS fraud_tpv
    FROM payments
    JOIN payment_labels label USING (payment_id)
    JOIN first_decisions ON entity_id = payment_id AND incremental
    JOIN timeframes ON timeframe = 'mature_90_30' AND payments.created_at BETWEEN starts AND ends
    WHERE payments.amount IS NOT NULL AND delivery_type IS NOT NULL
    WINDOW at_or_above AS (PARTITION BY delivery_type ORDER BY payments.amount DESC)
)
SELECT *, round(10000 * fraud_count / manual_review_load) / 100 AS bad_rate_pct,
    round_even(manual_review_load / 2, 0) < 600
        AND (bad_rate_pct >= 8 OR (bad_rate_pct >= 6
            AND round_even(round(fraud_tpv * 100) / 2, 0) >= 1400000)) AS passes_threshold
FROM curve
