-- uses: precision_report, trailing_windows
SELECT alert,
    (row_number() OVER (ORDER BY max(precision_pct) DESC, alert))::INT AS position,
    max(precision_pct) AS best_precision_pct,
    first(time_window ORDER BY precision_pct DESC, window_days) AS best_window,
    count(*)::INT AS windows_passed
FROM precision_report JOIN trailing_windows USING (time_window)
WHERE precision_pct >= 10
GROUP BY alert
