-- Every node of every stored rule's conditions, with its place in the document.
WITH RECURSIVE nodes AS (
    SELECT rule_id, []::BIGINT[] AS place, if(json_valid(rule_json), rule_json, NULL) -> '$.conditions' AS node
    FROM decision_rules
    UNION ALL
    SELECT rule_id, list_append(place, generate_subscripts(children, 1)), unnest(children)
    FROM (SELECT *, if(json_type(node, '$.all') = 'ARRAY', node -> '$.all[*]', node -> '$.any[*]')
        AS children FROM nodes)
)
SELECT rule_id, place,
    CASE WHEN json_type(node, '$.all') = 'ARRAY' THEN 'all' WHEN json_type(node, '$.any') = 'ARRAY'
        THEN 'any' ELSE 'leaf' END
        AS kind,
    if((node -> '$.not')::VARCHAR = 'true', -1, 1) AS sign,
    node ->> '$.fact' AS fact, node ->> '$.operator' AS operator, node -> '$.value' AS operand
FROM nodes
