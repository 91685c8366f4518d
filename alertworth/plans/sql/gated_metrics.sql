-- Incremental value without its free-text error column.
-- uses: precision_leaderboard, alert_catalog, monthly_metrics, timeframes
WITH filled AS (
    SELECT alert_name, timeframe, coalesce(status, 'skipped') AS status, coalesce(COLUMNS('load$|count$|pct$|tpv$'), 0)
    FROM (
        SELECT alert_name, timeframe FROM alert_catalog, timeframes
        WHERE fetched AND alert_name IN (SELECT alert FROM precision_leaderboard)
    ) LEFT JOIN monthly_metrics USING (alert_name, timeframe)
)
SELECT *, monthly_manual_review_load < 600
    AND (bad_rate_pct >= 8 OR (bad_rate_pct >= 6 AND monthly_fraud_tpv >= 14000)) AS passes_threshold
FROM filled
