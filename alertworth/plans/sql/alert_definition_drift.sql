-- uses: alert_verdicts, broken_alerts, clean_sheet
WITH fired AS (
    SELECT alert_name, payment_id, true AS by_conditions FROM alert_verdicts WHERE clock = 'arrival'
), listed AS (
    SELECT DISTINCT unnest(names) AS alert_name, payment_id, true AS in_sheet FROM clean_sheet
)
SELECT alert_name,
    count(*) FILTER (by_conditions AND in_sheet) AS flagged_both,
    count(*) FILTER (by_conditions IS NULL) AS sheet_only,
    count(*) FILTER (in_sheet IS NULL) AS conditions_only,
    flagged_both / count(*) AS agreement
FROM fired FULL JOIN listed USING (alert_name, payment_id)
WHERE alert_name IN (SELECT alert_name FROM alert_conditions EXCEPT FROM broken_alerts)
    AND payment_id IN (SELECT payment_id FROM payments WHERE created_at >= TIMESTAMPTZ '2024-01-01 02:00:00+00')
GROUP BY alert_name
