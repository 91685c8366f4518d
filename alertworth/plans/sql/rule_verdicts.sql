-- The entities that each valid rule matches. Truth is 1, unknown 0 and falsehood -1.
-- uses: rule_nodes, rule_validation, rule_leaf_truths, field_values
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT rule_id, place, entity_id, sign * coalesce(2 * holds::INT - 1, 0) AS truth FROM rule_leaf_truths
    UNION ALL
    SELECT rule_id, place, entity_id, sign * if(kind = 'all', 1, -1)
    FROM rule_nodes node JOIN decision_rules USING (rule_id) JOIN rule_validation USING (rule_id)
    JOIN (SELECT DISTINCT entity_type, entity_id FROM field_values) USING (entity_type)
    WHERE valid AND kind <> 'leaf'
        AND NOT EXISTS (FROM rule_nodes child WHERE child.rule_id = node.rule_id
            AND child.place = list_append(node.place, 1))
), levels(rule_id, place, entity_id, truth) AS (
    FROM inputs WHERE len(place) = (SELECT max(len(place)) FROM inputs)
    UNION ALL (
        FROM inputs WHERE len(place) = (SELECT min(len(place)) - 1 FROM levels)
        UNION ALL
        SELECT node.rule_id, node.place, entity_id, sign * if(kind = 'all', min(truth), max(truth))
        FROM levels JOIN rule_nodes node ON node.rule_id = levels.rule_id AND node.place = array_pop_back(levels.place)
        WHERE len(levels.place) > 0
        GROUP BY node.rule_id, node.place, entity_id, sign, kind
    )
)
SELECT rule_id, entity_id FROM levels WHERE len(place) = 0 AND truth = 1
