-- What each stored rule decides when it matches.
SELECT rule_id, entity_type,
    try_cast(document ->> '$.priority' AS INT) AS priority,
    document ->> '$.event.params.decision' AS decision,
    document ->> '$.event.params.subcategory' AS subcategory,
    if(json_type(document, '$.event.params.mos') = 'ARRAY', document ->> '$.event.params.mos[*]', NULL) AS mos
FROM (SELECT *, if(json_valid(rule_json), rule_json, NULL) AS document FROM decision_rules)
