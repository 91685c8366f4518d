SELECT payment_id, amount, is_fraud, is_bad, labeled_at FROM payment_labels
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY labeled_at DESC NULLS LAST, is_fraud DESC NULLS LAST, is_bad DESC NULLS LAST, amount DESC NULLS LAST) = 1
