-- uses: clean_sheet
SELECT source_file, row_no, payment_id, alert_codes, added_at, reviewed, risk_status_enum, date_reviewed
FROM clean_sheet WHERE in_scope
