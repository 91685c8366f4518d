-- uses: rule_verdicts, rule_events
SELECT entity_id::BIGINT AS org_id, rule_id, priority, decision,
    count(payment_id) AS payments, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS payment_amount
FROM rule_verdicts JOIN rule_events USING (rule_id) LEFT JOIN payments ON payments.org_id::VARCHAR = entity_id
WHERE entity_type = 'organization'
GROUP BY entity_id, rule_id, priority, decision
