-- uses: alert_hits, tagged_payments
WITH hits AS (
    SELECT alert_name, timeframe, payment_id, is_fraud, count(*) OVER (PARTITION BY alert_name, timeframe) AS hits
    FROM alert_hits JOIN tagged_payments USING (payment_id)
)
SELECT timeframe, a.alert_name AS alert_a, b.alert_name AS alert_b, a.hits AS hits_a, b.hits AS hits_b,
    count(*) AS shared, count(*) FILTER (a.is_fraud) AS shared_fraud,
    shared / (a.hits + b.hits - shared) AS jaccard, shared / least(a.hits, b.hits) AS containment
FROM hits a JOIN hits b USING (timeframe, payment_id)
WHERE a.alert_name < b.alert_name
GROUP BY timeframe, a.alert_name, b.alert_name, a.hits, b.hits
