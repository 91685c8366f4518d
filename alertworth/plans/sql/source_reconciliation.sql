-- uses: clean_sheet
SELECT payment_id, 'unknown_in_sheet' AS issue FROM clean_sheet ANTI JOIN payments USING (payment_id)
    WHERE payment_id <> ''
UNION SELECT payment_id, 'unknown_in_labels' FROM payment_labels ANTI JOIN payments USING (payment_id)
UNION SELECT payment_id, 'no_label' FROM payments ANTI JOIN payment_labels USING (payment_id)
UNION SELECT payment_id, 'no_decision' FROM payments ANTI JOIN decisions ON entity_id = payment_id
UNION SELECT payment_id, 'amount_differs' FROM payments JOIN payment_labels USING (payment_id)
    WHERE payments.amount <> payment_labels.amount
UNION SELECT payment_id, 'repeated_label' FROM payment_labels GROUP BY payment_id HAVING count(*) > 1
UNION SELECT payment_id, 'conflicting_label' FROM payment_labels GROUP BY payment_id HAVING count(DISTINCT is_fraud) = 2
