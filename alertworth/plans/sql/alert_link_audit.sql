-- uses: alert_links, clean_sheet
WITH linked AS (FROM alert_links LEFT JOIN saved_queries USING (url))
SELECT alert_name, url, 'dead' AS doubt FROM linked WHERE sql_text IS NULL
UNION SELECT alert_name, url, 'guessed' FROM linked WHERE NOT confirmed
UNION SELECT alert_name, url, 'contested' FROM linked JOIN clean_sheet ON names = [alert_name] AND alert_url <> url
UNION SELECT alert_name, url, 'other_name' FROM linked WHERE name <> alert_name
