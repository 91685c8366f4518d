-- The replay timeframes; both bounds are inclusive.
SELECT * FROM (VALUES
    ('last_2w', 14, TIMESTAMPTZ '2024-01-17 00:00:00+00', TIMESTAMPTZ 'infinity'),
    ('mature_90_30', 60, TIMESTAMPTZ '2023-11-02 00:00:00+00', TIMESTAMPTZ '2024-01-01 00:00:00+00')
) AS frames(timeframe, span_days, starts, ends)
