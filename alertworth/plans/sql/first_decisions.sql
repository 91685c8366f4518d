SELECT entity_id, created_at, decision, source, subcategory,
    coalesce(subcategory IN ('policy', 'compliance')
        OR (source = 'system' AND decision = 'approve'), false) AS incremental
FROM decisions LEFT JOIN decision_codes USING (code_id)
QUALIFY row_number() OVER (
    PARTITION BY entity_id
    ORDER BY created_at NULLS LAST, decision NULLS LAST, source NULLS LAST, subcategory NULLS LAST) = 1
