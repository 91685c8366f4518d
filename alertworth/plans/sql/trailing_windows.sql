-- The precision windows.
SELECT time_window, window_days, TIMESTAMP '2024-01-31 02:00:00' - to_days(window_days) AS cutoff
FROM (VALUES ('1d', 1), ('3d', 3), ('1w', 7), ('2w', 14), ('1m', 30)) AS windows(time_window, window_days)
