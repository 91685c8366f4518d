-- uses: alert_hits, payment_rule_matches, tagged_payments
WITH holds AS (
    SELECT payment_id, rule_id FROM payment_rule_matches WHERE decision IN ('pending', 'declined')
), closest AS (
    SELECT alert_name, timeframe, rule_id FROM alert_hits JOIN holds USING (payment_id)
    GROUP BY alert_name, timeframe, rule_id
    QUALIFY row_number() OVER (PARTITION BY alert_name, timeframe ORDER BY count(*) DESC, rule_id) = 1
)
SELECT alert_name, timeframe,
    count(*) AS hits, count(*) FILTER (held) AS held_hits, count(*) FILTER (NOT held) AS new_hits,
    count(*) FILTER (is_fraud AND NOT held) AS new_fraud,
    coalesce(sum(amount) FILTER (is_fraud AND NOT held), 0)::DECIMAL(28, 2) AS new_fraud_amount,
    min(rule_id) AS closest_rule_id
FROM (SELECT *, payment_id IN (SELECT payment_id FROM holds) AS held
    FROM alert_hits JOIN tagged_payments USING (payment_id))
LEFT JOIN closest USING (alert_name, timeframe)
GROUP BY alert_name, timeframe
