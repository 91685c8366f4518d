-- uses: review_queue
SELECT queue.payment_id,
    coalesce(bool_or(is_fraud), false) AS is_fraud,
    coalesce(bool_or(is_bad), false) AS is_bad,
    count(label.payment_id) > 0 AS found
FROM review_queue queue LEFT JOIN payment_labels label ON label.payment_id = queue.payment_id
GROUP BY queue.payment_id
