-- uses: alert_verdicts
SELECT alert_name, payment_id FROM alert_verdicts WHERE clock = 'run_day'
