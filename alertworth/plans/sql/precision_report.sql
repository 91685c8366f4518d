-- A tie in hundredths of a percent is exact in floating point, so round_even settles it correctly.
-- uses: precision_counts
SELECT time_window, alert, total_payments, fraud_payments,
    round_even(10000 * fraud_payments / total_payments, 0) / 100 AS precision_pct
FROM precision_counts
