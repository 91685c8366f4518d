-- uses: tagged_sheet
SELECT count(*) AS queue_rows,
    count(DISTINCT payment_id) AS distinct_ids,
    count(DISTINCT payment_id) FILTER (payment_id NOT IN (SELECT payment_id FROM payment_labels)) AS ids_without_label,
    count(*) FILTER (label_fraud) AS label_fraud_rows,
    count(*) FILTER (verdict_fraud AND NOT label_fraud) AS verdict_only_rows,
    count(*) FILTER (reviewed = '') AS blank_rows,
    count(*) FILTER (lower(reviewed) = 'no') AS no_rows,
    count(*) FILTER (is_reviewed) AS reviewed_rows
FROM tagged_sheet WHERE in_scope
