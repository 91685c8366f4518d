-- uses: alert_verdicts
SELECT payment_id, org_id, amount, created_at,
    count(*)::INT AS alert_count, string_agg(alert_name, ', ' ORDER BY alert_name) AS alert_codes
FROM alert_verdicts JOIN payments USING (payment_id) WHERE clock = 'arrival' GROUP BY ALL
