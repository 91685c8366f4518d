-- uses: payer_links
WITH RECURSIVE reach(origin, org_id) AS (
    SELECT org_id, org_id FROM organizations
    UNION
    SELECT origin, neighbour FROM reach JOIN payer_links USING (org_id) WHERE origin < neighbour
)
SELECT org_id, ring_id, count(*) OVER ring AS ring_size,
    count(*) FILTER (list_contains(risk_labels, 'fraud')) OVER ring AS marked_orgs
FROM organizations JOIN (SELECT org_id, min(origin) AS ring_id FROM reach GROUP BY org_id) USING (org_id)
WINDOW ring AS (PARTITION BY ring_id)
