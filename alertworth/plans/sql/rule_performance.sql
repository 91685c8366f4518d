-- uses: payment_rule_matches, rule_events, rule_validation, tagged_payments, timeframes
WITH matches AS (
    SELECT rule_id, timeframe, is_fraud,
        row_number() OVER (PARTITION BY timeframe, payment_id ORDER BY priority DESC NULLS LAST, rule_id) = 1 AS wins
    FROM payment_rule_matches
    JOIN tagged_payments USING (payment_id)
    JOIN timeframes ON created_at BETWEEN starts AND ends
)
SELECT rule_id, timeframe, decision,
    count(wins) AS matched, count(*) FILTER (is_fraud) AS matched_fraud,
    count(*) FILTER (wins) AS decided, count(*) FILTER (wins AND is_fraud) AS decided_fraud,
    coalesce(round(10000 * matched_fraud / nullif(matched, 0)) / 100, 0) AS bad_rate_pct
FROM (FROM rule_events JOIN rule_validation USING (rule_id), timeframes WHERE valid AND entity_type = 'payment')
LEFT JOIN matches USING (rule_id, timeframe)
GROUP BY rule_id, timeframe, decision
