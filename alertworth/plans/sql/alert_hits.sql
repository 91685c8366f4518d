-- uses: alert_verdicts, timeframes
SELECT alert_name, timeframe, payment_id FROM alert_verdicts JOIN timeframes ON clock = timeframe
