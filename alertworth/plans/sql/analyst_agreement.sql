-- uses: tagged_sheet
WITH counts AS (
    SELECT lower(analyst) AS analyst,
        count(*) FILTER (verdict_fraud AND label_fraud) AS both_fraud,
        count(*) FILTER (verdict_fraud AND NOT label_fraud) AS verdict_only,
        count(*) FILTER (label_fraud AND NOT verdict_fraud) AS label_only,
        count(*) FILTER (NOT is_fraud) AS neither,
        count(*) AS n,
        (both_fraud + verdict_only) * (both_fraud + label_only)
            + (neither + label_only) * (neither + verdict_only) AS chance
    FROM tagged_sheet
    WHERE is_reviewed AND payment_id <> ''
        AND payment_id IN (SELECT payment_id FROM payment_labels WHERE is_fraud IS NOT NULL)
    GROUP BY lower(analyst)
)
SELECT * EXCLUDE (n, chance), (n * (both_fraud + neither) - chance) / nullif(n * n - chance, 0) AS kappa FROM counts
