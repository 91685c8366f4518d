-- uses: clean_sheet
SELECT alert_name,
    coalesce(
        last(alert_url ORDER BY source_file, row_no) FILTER (len(names) = 1),
        first(alert_url ORDER BY source_file, row_no)) AS url,
    bool_or(len(names) = 1) AS confirmed
FROM (SELECT *, unnest(names) AS alert_name FROM clean_sheet WHERE alert_url IS NOT NULL)
GROUP BY alert_name
