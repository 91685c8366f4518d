-- uses: timeframes
WITH dated AS (
    SELECT node_id, alert_name, table_alias || '.' || column_name AS field, source_text AS original,
        if(sql_op = 'LAST_DAYS' AND field IN ('p.created_at', 'p.scheduled_at', 'dm.created_at'),
            'replaced', 'kept') AS action
    FROM alert_conditions WHERE kind = 'leaf' AND column_name IN ('created_at', 'scheduled_at', 'reviewed_at')
), actions AS (
    FROM dated
    UNION ALL
    SELECT node_id, alert_name, 'p.created_at', NULL, 'added' FROM alert_conditions
    WHERE depth = 0 AND alert_name NOT IN (SELECT alert_name FROM dated WHERE action = 'replaced')
)
SELECT node_id, timeframe, alert_name, field, original, action,
    if(action = 'kept', NULL, starts) AS lower_bound,
    if(action = 'kept' OR isinf(ends), NULL, ends) AS upper_bound
FROM actions, timeframes
