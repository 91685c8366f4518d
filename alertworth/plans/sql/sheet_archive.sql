SELECT unnest(['csv', 'json']) AS file_format,
    source_file, row_no, payment_id, amount, created_at, alert_codes, reviewed, notes
FROM review_sheet
