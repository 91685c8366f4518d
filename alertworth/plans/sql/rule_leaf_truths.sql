-- The outcome of every leaf of every valid rule on every entity of its kind, before any not.
-- uses: rule_nodes, rule_validation, field_types, field_values
WITH leaves AS MATERIALIZED (
    SELECT rule_id, entity_type, place, sign, fact, operator, operand, field,
        if(json_type(operand) = 'ARRAY', operand -> '$[*]',
            [operand]).list_filter(lambda item: item::VARCHAR <> 'null') AS given,
        list_filter(given, lambda item: CASE field_type
            WHEN 'number' THEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'boolean' THEN json_type(item) = 'BOOLEAN'
            ELSE json_type(item) = 'VARCHAR' END).list_transform(lambda item: item ->> '$') AS texts,
        list_transform(texts, lambda item: CASE field_type
            WHEN 'number' THEN item::DOUBLE
            WHEN 'boolean' THEN item::BOOLEAN::INT
            WHEN 'time' THEN epoch_us(try_cast(item AS TIMESTAMPTZ)) END) AS numbers,
        if(len(texts) = len(given), false, NULL) AS on_miss
    FROM rule_nodes
    JOIN decision_rules USING (rule_id) JOIN rule_validation USING (rule_id) JOIN feature_catalog USING (fact)
    JOIN field_types ON field = table_alias || '.' || column_name
    WHERE valid AND kind = 'leaf'
), compared AS (
    SELECT *,
        if(field = 'dm.routing_number' AND length(text) BETWEEN 1 AND 8, lpad(text, 9, '0'), text) AS known,
        if(field_type = 'text', (known > texts[1])::INT - (known < texts[1])::INT, sign(number - numbers[1])) AS versus,
        if(field_type = 'text', list_contains(texts, known), list_contains(numbers, number)) OR on_miss AS listed,
        list_has_any(items, texts) OR on_miss AS shares_an_item
    FROM leaves JOIN field_values USING (entity_type, field)
)
SELECT rule_id, place, sign, entity_id, CASE operator
    WHEN 'equal' THEN versus = 0 WHEN 'notEqual' THEN versus <> 0
    WHEN 'lessThan' THEN versus < 0 WHEN 'lessThanInclusive' THEN versus <= 0
    WHEN 'greaterThan' THEN versus > 0 WHEN 'greaterThanInclusive' THEN versus >= 0
    WHEN 'in' THEN listed WHEN 'notIn' THEN NOT listed
    WHEN 'contains' THEN shares_an_item WHEN 'doesNotContain' THEN NOT shares_an_item
    WHEN 'intersects' THEN shares_an_item WHEN 'containsArray' THEN list_has_all(items, texts)
    WHEN 'isNull' THEN known IS NULL WHEN 'isNotNull' THEN known IS NOT NULL
    WHEN 'isNullOrEmpty' THEN coalesce(len(items), length(known), 0) = 0
    WHEN 'isDateWithinRange' THEN if(field_type = 'time', number, NULL) + if((operand ->> '$.inclusive') = 'true', 1, 0)
        > epoch_us(TIMESTAMP '2024-01-31') + (operand ->> '$.daysOffset')::DOUBLE * 86400e6
    WHEN 'regExpMatches' THEN regexp_matches(
        if(field_type = 'text', known, NULL), if((operand ->> '$.flags') = 'i', '(?i)',
            '') || (operand ->> '$.pattern'))
    WHEN 'lengthGreaterThan' THEN if(field_type = 'text', length(known),
        len(items)) > try_cast(operand::VARCHAR AS DOUBLE)
END AS holds
FROM compared
