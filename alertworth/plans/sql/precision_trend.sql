-- uses: reviewed_pairs
WITH calendar AS (
    SELECT alert, unnest(generate_series(min(added_at)::DATE, max(added_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM reviewed_pairs GROUP BY alert
), daily AS (
    SELECT calendar.alert, day, count(pair.alert) AS day_total, count(*) FILTER (is_fraud) AS day_fraud
    FROM calendar LEFT JOIN reviewed_pairs pair ON pair.alert = calendar.alert AND added_at::DATE = day
    GROUP BY ALL
)
SELECT *,
    (sum(day_total) OVER week)::BIGINT AS week_total,
    (sum(day_fraud) OVER week)::BIGINT AS week_fraud,
    round_even(10000 * week_fraud / nullif(week_total, 0), 0) / 100 AS week_precision_pct
FROM daily WINDOW week AS (PARTITION BY alert ORDER BY day ROWS 6 PRECEDING)
