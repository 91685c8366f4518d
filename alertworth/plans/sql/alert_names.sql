-- uses: clean_sheet, alert_links
SELECT alert_name,
    (row_number() OVER (ORDER BY alert_name))::INT AS position,
    count(*) AS queue_rows,
    alert_name NOT IN (SELECT alert_name FROM alert_links) AS lacks_link
FROM (SELECT unnest(list_distinct(names)) AS alert_name FROM clean_sheet WHERE in_scope)
GROUP BY alert_name
