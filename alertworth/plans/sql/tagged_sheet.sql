-- Cleaned sheet rows with their fraud tags.
-- uses: clean_sheet, fraud_ids
SELECT clean_sheet.*,
    fraud_ids.payment_id IS NOT NULL AS label_fraud,
    risk_status_enum IN ('Bad Payment', 'bad payment') AS verdict_fraud,
    label_fraud OR verdict_fraud AS is_fraud
FROM clean_sheet LEFT JOIN fraud_ids ON fraud_ids.payment_id = clean_sheet.payment_id
