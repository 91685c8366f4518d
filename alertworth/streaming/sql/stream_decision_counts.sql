SELECT date_trunc('hour', coalesce(created_at, synced_at)) AS hour_start,
    coalesce(source, 'unknown') AS source, coalesce(decision, 'unknown') AS decision,
    count(DISTINCT decision_id) AS decisions,
    count(DISTINCT decision_id) FILTER (synced_at > created_at + INTERVAL 1 HOUR) AS late_decisions
FROM decisions GROUP BY 1, 2, 3
