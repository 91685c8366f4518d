-- uses: clean_sheet
SELECT source_file, row_no, payment_id, added_at, min(labeled_at) AS confirmed_at,
    (epoch_us(confirmed_at) - epoch_us(added_at)) // 1000000 AS lead_seconds
FROM clean_sheet JOIN payment_labels USING (payment_id)
WHERE is_dated AND is_fraud AND labeled_at BETWEEN added_at AND added_at + INTERVAL 336 HOUR
GROUP BY source_file, row_no, payment_id, added_at
