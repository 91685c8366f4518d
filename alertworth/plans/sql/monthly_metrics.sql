-- Every defined alert's metrics, scaled to 30 days.
-- uses: alert_metrics, timeframes
SELECT alert_metrics.*,
    round_even(manual_review_load * 30 / span_days, 0)::BIGINT AS monthly_manual_review_load,
    round_even(round(fraud_tpv * 100) * 30 / span_days, 0) / 100 AS monthly_fraud_tpv
FROM alert_metrics JOIN timeframes USING (timeframe)
