-- uses: precision_report, precision_leaderboard, gated_metrics, conversion_report
WITH counts AS (
    SELECT (SELECT count(DISTINCT alert) FROM precision_report) AS alerts_evaluated,
        (SELECT count(*) FROM precision_leaderboard) AS alerts_qualified,
        count(DISTINCT alert_name) AS alerts_replayed,
        count(DISTINCT alert_name) FILTER (status = 'failed') AS alerts_failed,
        count(DISTINCT alert_name) FILTER (status = 'skipped') AS alerts_skipped,
        count(DISTINCT alert_name) FILTER (passes_threshold) AS alerts_escalated,
        (SELECT count(*) FROM conversion_report WHERE escalated) AS rules_written,
        (SELECT count(*) FROM conversion_report WHERE escalated AND fully_mappable) AS rules_fully_mappable
    FROM gated_metrics
)
SELECT '20240131' AS run_date,
    CASE WHEN alerts_evaluated = 0 THEN 'no_payments' WHEN alerts_escalated = 0
        THEN 'nothing_escalated' ELSE 'complete' END
        AS status,
    *
FROM counts
