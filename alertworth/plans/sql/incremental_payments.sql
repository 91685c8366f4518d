-- uses: alert_hits, first_decisions
SELECT alert_name, timeframe, payment_id,
    if(subcategory IN ('policy', 'compliance'), subcategory, 'auto_approved') AS reason, amount, is_fraud
FROM alert_hits JOIN payment_labels USING (payment_id) JOIN first_decisions ON entity_id = payment_id AND incremental
