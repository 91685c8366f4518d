-- uses: alert_names
SELECT alert_name, queue_rows, first(alert_name) OVER alike AS usual_name, first(queue_rows) OVER alike AS usual_rows
FROM alert_names
WINDOW alike AS (
    PARTITION BY lower(regexp_replace(alert_name, '[^\pL\pN]', '', 'g')) ORDER BY queue_rows DESC, alert_name)
QUALIFY alert_name <> usual_name
