-- uses: clean_sheet
SELECT source_file, row_no,
    CASE
        WHEN payment_id = '' THEN 'no_id' WHEN added_at IS NULL THEN 'bad_time' WHEN len(names) = 0 THEN 'no_alerts'
        ELSE 'accepted'
    END AS status,
    payment_id, added_at, names AS alerts
FROM clean_sheet
