-- uses: clean_sheet, alert_names, alert_links
SELECT count(*) AS sheet_rows,
    count(*) FILTER (payment_id = '') AS without_id,
    count(*) FILTER (payment_id <> '' AND added_at IS NULL) AS unreadable_time,
    count(*) FILTER (is_dated AND NOT in_scope) AS too_old,
    count(*) FILTER (in_scope) AS in_scope,
    (SELECT count(*) FROM alert_names) AS unique_alerts,
    (SELECT count(*) FROM alert_names WHERE lacks_link) AS alerts_without_link,
    (SELECT count(*) FROM alert_links WHERE confirmed) AS confirmed_links,
    (SELECT count(*) FROM alert_links WHERE NOT confirmed) AS fallback_links
FROM clean_sheet
