-- uses: precision_counts
SELECT time_window, alert, total_payments, fraud_before, fraud_payments AS fraud_after,
    round_even(10000 * fraud_before / total_payments, 0) < 1000
        AND round_even(10000 * fraud_payments / total_payments, 0) >= 1000 AS crossed
FROM precision_counts
