-- uses: clean_sheet
SELECT source_file, row_no, payment_id, added_at,
    count(decision_id) OVER (PARTITION BY source_file, row_no) AS earlier_decisions,
    decision_id, created_at AS decided_at, decision, source
FROM clean_sheet LEFT JOIN (SELECT DISTINCT * FROM decisions) ON entity_id = payment_id AND created_at <= added_at
WHERE is_dated
QUALIFY row_number() OVER (PARTITION BY source_file, row_no ORDER BY created_at DESC, decision_id DESC) = 1
