-- The payments that each alert flags under each reading, or clock, of its "last N days" filters.
-- Truth is 1, unknown 0 and falsehood -1, so AND is a minimum, OR a maximum and NOT a change of sign.
-- uses: field_types, field_values, broken_alerts, timeframes
WITH RECURSIVE nodes AS (
    SELECT *, table_alias || '.' || column_name AS field, if(negated, -1, 1) AS sign,
        coalesce(sql_op = 'LAST_DAYS' AND field IN ('p.created_at', 'p.scheduled_at', 'dm.created_at'), false) AS moves
    FROM alert_conditions ANTI JOIN broken_alerts USING (alert_name)
), leaves AS MATERIALIZED (
    SELECT *,
        list_transform(
            if(json_type(value_json) = 'ARRAY', value_json ->> '$[*]', [value_json ->> '$']),
            lambda item: if(field = 'dm.routing_number' AND length(item) BETWEEN 1 AND 8, lpad(item, 9, '0'), item)
        ) AS texts,
        list_transform(texts, lambda item: CASE field_type
            WHEN 'number' THEN try_cast(item AS DOUBLE)
            WHEN 'boolean' THEN try_cast(item AS BOOLEAN)::INT
            WHEN 'time' THEN epoch_us(try_cast(item AS TIMESTAMPTZ)) END) AS numbers,
        try_cast(texts[1] AS DOUBLE) * 86400e6 AS span
    FROM nodes JOIN field_types USING (field)
), clocks AS (
    SELECT timeframe AS clock, starts, ends FROM timeframes
    UNION ALL SELECT unnest(['run_day', 'arrival', 'all_history']), NULL, NULL
), tested AS (
    SELECT depth, clock, alert_name, parent_id, payment_id, sign,
        if(leaves.field_type = 'text', (text > texts[1])::INT - (text < texts[1])::INT,
            sign(number - numbers[1])) AS to_first,
        if(leaves.field_type = 'text', (text > texts[2])::INT - (text < texts[2])::INT,
            sign(number - numbers[2])) AS to_second,
        if(leaves.field_type = 'text', list_contains(texts, text), list_contains(numbers, number)) AS listed,
        CASE sql_op
            WHEN '=' THEN to_first = 0 WHEN '<>' THEN to_first <> 0 WHEN '!=' THEN to_first <> 0
            WHEN '<' THEN to_first < 0 WHEN '<=' THEN to_first <= 0
            WHEN '>' THEN to_first > 0 WHEN '>=' THEN to_first >= 0
            WHEN 'BETWEEN' THEN to_first >= 0 AND to_second <= 0
            WHEN 'IN' THEN listed WHEN 'NOT IN' THEN NOT listed
            WHEN 'IS NULL' THEN text IS NULL WHEN 'IS NOT NULL' THEN text IS NOT NULL
            WHEN 'LIKE' THEN text LIKE texts[1]
            ELSE CASE
                WHEN moves AND starts IS NOT NULL THEN make_timestamptz(number::BIGINT) BETWEEN starts AND ends
                WHEN clock = 'all_history' AND field = 'p.created_at' THEN true
                WHEN clock = 'arrival' THEN number >= floor(epoch_us(created_at) / 86400e6) * 86400e6 - span
                ELSE number >= epoch_us(TIMESTAMP '2024-01-31') - span
            END
        END AS holds
    FROM leaves
    JOIN field_values USING (field)
    JOIN payments ON entity_type = 'payment' AND payment_id = entity_id, clocks
), inputs AS MATERIALIZED (
    SELECT depth, clock, alert_name, parent_id, payment_id, sign * coalesce(2 * holds::INT - 1, 0) AS truth FROM tested
    UNION ALL
    SELECT depth, clock, alert_name, parent_id, payment_id, sign * if(kind = 'and', 1, -1)
    FROM nodes, clocks, payments
    WHERE kind <> 'leaf' AND NOT EXISTS (FROM nodes child WHERE child.parent_id = nodes.node_id)
), levels(depth, clock, alert_name, parent_id, payment_id, truth) AS (
    FROM inputs WHERE depth = (SELECT max(depth) FROM nodes)
    UNION ALL (
        FROM inputs WHERE depth = (SELECT min(depth) - 1 FROM levels)
        UNION ALL
        SELECT nodes.depth, clock, nodes.alert_name, nodes.parent_id, payment_id,
            sign * if(kind = 'and', min(truth), max(truth))
        FROM levels JOIN nodes ON node_id = levels.parent_id
        GROUP BY nodes.depth, clock, nodes.alert_name, nodes.parent_id, payment_id, node_id, sign, kind
    )
)
SELECT clock, alert_name, payment_id
FROM levels JOIN clocks USING (clock) JOIN payments USING (payment_id)
WHERE depth = 0 AND truth = 1
    AND (starts IS NULL OR alert_name IN (SELECT alert_name FROM nodes WHERE moves)
        OR created_at BETWEEN starts AND ends)
