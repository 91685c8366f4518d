-- uses: alert_names, alert_links
WITH located AS (
    SELECT alert_name, coalesce(url, (SELECT min(url) FROM saved_queries WHERE name = alert_name)) AS url
    FROM alert_names LEFT JOIN alert_links USING (alert_name)
)
SELECT alert_name,
    lower(regexp_replace(alert_name, '[^A-Za-z0-9]', '_', 'g')) AS slug,
    located.url,
    coalesce(saved.sql_text, 'Fail to fetch') AS sql_text,
    saved.sql_text IS NOT NULL AS fetched
FROM located LEFT JOIN saved_queries saved ON saved.url = located.url
