-- uses: gated_metrics, precision_leaderboard, alert_catalog
SELECT alert_name, list(timeframe ORDER BY timeframe) AS passing_timeframes, best_precision_pct, url, sql_text
FROM gated_metrics JOIN alert_catalog USING (alert_name) JOIN precision_leaderboard ON alert = alert_name
WHERE passes_threshold
GROUP BY ALL
