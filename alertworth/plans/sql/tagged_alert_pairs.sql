-- uses: reviewed_pairs, trailing_windows
SELECT source_file, row_no, piece_no, payment_id, alert, added_at, label_fraud, verdict_fraud,
    arg_min(time_window, window_days) AS shortest_window
FROM reviewed_pairs JOIN trailing_windows ON added_at >= cutoff
GROUP BY ALL
