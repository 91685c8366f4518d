-- uses: rule_verdicts, rule_events
SELECT entity_id AS payment_id, rule_id, priority, decision, subcategory, mos
FROM rule_verdicts JOIN rule_events USING (rule_id) WHERE entity_type = 'payment'
