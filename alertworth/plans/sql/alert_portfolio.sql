-- uses: incremental_payments
WITH RECURSIVE caught AS MATERIALIZED (
    SELECT list(DISTINCT alert_name) AS alerts, bool_or(is_fraud) AS is_fraud
    FROM incremental_payments WHERE timeframe = 'mature_90_30' GROUP BY payment_id
), picks(picked, new_payments, new_fraud) AS (
    SELECT []::VARCHAR[], 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT list_append(picked, alert_name), count(*) AS uncovered, count(*) FILTER (is_fraud) AS fraud
    FROM (SELECT picked, is_fraud, unnest(alerts) AS alert_name FROM picks, caught
        WHERE NOT list_has_any(alerts, picked))
    GROUP BY picked, alert_name HAVING fraud > 0 AND 100 * fraud >= 8 * uncovered
    QUALIFY row_number() OVER (ORDER BY fraud DESC, uncovered, alert_name) = 1
)
SELECT len(picked)::INT AS step, picked[-1] AS alert_name, new_payments, new_fraud,
    (sum(new_payments) OVER so_far)::BIGINT AS total_payments, (sum(new_fraud) OVER so_far)::BIGINT AS total_fraud
FROM picks WHERE len(picked) > 0 WINDOW so_far AS (ORDER BY len(picked))
