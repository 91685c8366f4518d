-- All sheet rows with their text stripped, their times read and their alert names split.
-- uses: sheet_times
WITH stripped AS (
    SELECT source_file, row_no, added_at, date_reviewed, alert_url,
        regexp_replace(
            coalesce(COLUMNS(['payment_id', 'alert_codes', 'analyst', 'reviewed', 'risk_status_enum']), ''),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM review_sheet
)
SELECT stripped.* REPLACE (added.instant AS added_at),
    closed.instant AS reviewed_at,
    lower(reviewed) NOT IN ('', 'no') AS is_reviewed,
    payment_id <> '' AND added.instant IS NOT NULL AS is_dated,
    coalesce(payment_id <> '' AND added.instant >= TIMESTAMP '2024-01-01 02:00:00', false) AS in_scope,
    string_split(alert_codes, ',')
        .list_transform(lambda piece: regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
        .list_filter(lambda piece: piece <> '') AS names
FROM stripped
LEFT JOIN sheet_times added ON added.text = stripped.added_at
LEFT JOIN sheet_times closed ON closed.text = stripped.date_reviewed
