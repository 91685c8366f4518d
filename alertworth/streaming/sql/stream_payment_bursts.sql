WITH steps AS (
    SELECT *, coalesce(
        created_at > lag(created_at) OVER (PARTITION BY org_id ORDER BY created_at) + INTERVAL 30 MINUTE, true) AS opens
    FROM payments WHERE org_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT org_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS payments,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount, count(DISTINCT delivery_method_id) AS payees
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY org_id ORDER BY created_at) AS burst FROM steps)
GROUP BY org_id, burst HAVING count(*) >= 3
