-- uses: payer_links
WITH RECURSIVE reached(org_id, hops, nearest_org_id) USING KEY (org_id) AS (
    SELECT org_id, 0, org_id FROM organizations WHERE list_contains(risk_labels, 'fraud')
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_org_id) FROM reached JOIN payer_links USING (org_id)
    WHERE neighbour NOT IN (SELECT org_id FROM recurring.reached)
    GROUP BY neighbour
)
FROM reached
