-- uses: rule_nodes, rule_events
WITH faults AS (
    SELECT rule_events.rule_id,
        decision IS NULL OR bool_or(kind = 'leaf' AND (leaf.fact IS NULL OR operator IS NULL)) AS malformed,
        NOT list_contains(if(entity_type = 'payment', ['approved', 'pending', 'declined'],
            ['block', 'blockCompliance', 'blockRisk', 'accept', 'reject']), decision) AS bad_decision,
        bool_or(kind = 'leaf' AND (table_alias IS NULL
            OR (entity_type <> 'payment' AND table_alias <> 'o'))) AS bad_fact,
        len(list_filter(mos, lambda tag: coalesce(tag, '') NOT IN (
            'SF', 'ATO', '3ATO', 'Policy', 'Exposure', 'Compliance',
            'Specific Payor', 'Vendor-Side Fraud', 'Sanctions', 'SBB', 'Abuse'))) > 0 AS bad_tag,
        bool_or(operator NOT IN (
            'equal', 'notEqual', 'lessThan', 'lessThanInclusive', 'greaterThan', 'greaterThanInclusive',
            'in', 'notIn', 'contains', 'doesNotContain', 'intersects', 'containsArray',
            'isNull', 'isNotNull', 'isNullOrEmpty', 'isDateWithinRange', 'regExpMatches',
                'lengthGreaterThan')) AS bad_operator
    FROM rule_events
    LEFT JOIN rule_nodes leaf ON leaf.rule_id = rule_events.rule_id AND kind = 'leaf'
    LEFT JOIN feature_catalog ON feature_catalog.fact = leaf.fact AND status = 'mapped'
    GROUP BY rule_events.rule_id, entity_type, decision, mos
), listed AS (
    SELECT rule_id, if(malformed, ['malformed'], list_filter(
        [if(bad_decision, 'decision', NULL), if(bad_fact, 'fact', NULL), if(bad_tag, 'mos', NULL),
            if(bad_operator, 'operator', NULL)],
        lambda problem: problem IS NOT NULL)) AS problems
    FROM faults
)
SELECT rule_id, len(problems) = 0 AS valid, problems FROM listed
