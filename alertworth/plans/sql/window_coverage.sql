-- uses: reviewed_pairs, trailing_windows
SELECT time_window, window_days,
    count(DISTINCT alert) AS alerts, count(alert) AS pairs, count(DISTINCT payment_id) AS payments
FROM trailing_windows LEFT JOIN reviewed_pairs ON added_at >= cutoff
GROUP BY ALL
