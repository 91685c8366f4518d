-- uses: precision_report
WITH terms AS (
    SELECT *, total_payments::DOUBLE AS n, fraud_payments / total_payments AS p, 1.96::DOUBLE AS z,
        p + z * z / (2 * n) AS centre, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS spread
    FROM precision_report
)
SELECT time_window, alert, total_payments, fraud_payments,
    if(p = 0, 0, 100 * (centre - spread) / (1 + z * z / n)) AS lower_pct,
    if(p = 1, 100, 100 * (centre + spread) / (1 + z * z / n)) AS upper_pct,
    CASE WHEN lower_pct >= 10 THEN 'above' WHEN upper_pct < 10 THEN 'below' ELSE 'unsure' END AS verdict
FROM terms
