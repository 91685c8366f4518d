-- uses: rule_nodes, rule_validation, rule_leaf_truths
SELECT rule_id, (row_number() OVER (PARTITION BY rule_id ORDER BY place))::INT AS leaf_no, fact, operator,
    count(*) FILTER (holds) AS true_count,
    count(*) FILTER (NOT holds) AS false_count,
    count(entity_id) - count(holds) AS unknown_count
FROM rule_nodes JOIN decision_rules USING (rule_id) JOIN rule_validation USING (rule_id)
LEFT JOIN rule_leaf_truths USING (rule_id, place)
WHERE valid AND entity_type = 'payment' AND kind = 'leaf'
GROUP BY rule_id, place, fact, operator
