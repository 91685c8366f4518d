-- uses: clean_sheet
WITH stays AS (
    SELECT added_at::DATE AS opened_on, if(reviewed = '', NULL, greatest(added_at, reviewed_at)::DATE) AS closed_on
    FROM clean_sheet WHERE is_dated AND lower(reviewed) <> 'no'
), calendar AS (
    SELECT unnest(generate_series(min(opened_on), max(greatest(opened_on, closed_on)), INTERVAL 1 DAY))::DATE AS day
    FROM stays
)
SELECT day,
    count(*) FILTER (opened_on = day) AS opened,
    count(*) FILTER (closed_on = day) AS closed,
    count(*) - count(*) FILTER (closed_on <= day) AS backlog,
    avg(closed_on - opened_on) FILTER (closed_on = day) AS mean_wait_days
FROM calendar JOIN stays ON opened_on <= day
GROUP BY day
