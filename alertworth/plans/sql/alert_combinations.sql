-- uses: tagged_sheet
WITH RECURSIVE cells AS (
    SELECT list_distinct(names) AS names, is_fraud FROM tagged_sheet WHERE in_scope AND is_reviewed
), subsets AS (
    SELECT names, is_fraud, [name] AS chosen FROM cells, unnest(names) AS t(name)
    UNION ALL
    SELECT names, is_fraud, list_append(chosen, name) FROM subsets, unnest(names) AS t(name) WHERE name > chosen[-1]
)
SELECT array_to_string(chosen, ', ') AS alerts, len(chosen)::INT AS set_size,
    count(*) AS total_payments,
    count(*) FILTER (is_fraud) AS fraud_payments,
    round_even(10000 * fraud_payments / total_payments, 0) / 100 AS precision_pct
FROM subsets WHERE len(chosen) > 1
GROUP BY chosen HAVING count(*) >= 5 AND 500 * count(*) >= (SELECT count(*) FROM cells)
