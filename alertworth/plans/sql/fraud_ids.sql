-- The payments that some label calls fraud, and when the first one did.
SELECT payment_id, min(labeled_at) AS known_at FROM payment_labels WHERE is_fraud GROUP BY payment_id
