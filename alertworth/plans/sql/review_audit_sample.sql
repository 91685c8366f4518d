-- uses: reviewed_pairs
SELECT *,
    (row_number() OVER (PARTITION BY alert, is_fraud ORDER BY sha256(alert || '|' || payment_id)))::INT AS draw_no,
    count(*) OVER (PARTITION BY alert, is_fraud) AS stratum_size,
    stratum_size / least(stratum_size, 20) AS weight
FROM (SELECT alert, payment_id, bool_or(is_fraud) AS is_fraud FROM reviewed_pairs WHERE in_scope GROUP BY ALL)
QUALIFY draw_no <= 20
