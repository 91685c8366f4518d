WITH steps AS (
    SELECT *, decision IS DISTINCT FROM lag(decision)
        OVER (PARTITION BY entity_id ORDER BY created_at, decision_id) AS opens
    FROM (SELECT DISTINCT * FROM decisions WHERE created_at IS NOT NULL AND decision IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY entity_id ORDER BY created_at, decision_id)
        AS period_no FROM steps
)
SELECT entity_id, period_no, decision, min(created_at) AS valid_from,
    lead(min(created_at)) OVER (PARTITION BY entity_id ORDER BY period_no) AS valid_to, count(*) AS decisions
FROM numbered GROUP BY entity_id, period_no, decision
