-- uses: payment_rule_matches
SELECT payment_id,
    coalesce(list(rule_id ORDER BY rule_id) FILTER (rule_id IS NOT NULL), []) AS rule_ids,
    first(rule_id ORDER BY priority DESC NULLS LAST, rule_id) AS top_rule_id,
    first(decision ORDER BY priority DESC NULLS LAST, rule_id) AS decision
FROM payments LEFT JOIN payment_rule_matches USING (payment_id) GROUP BY payment_id
