-- A row per payment or organization and field that conditions can test. Times and booleans compare as numbers.
-- uses: payment_facts, field_types
WITH stored AS (
    SELECT 'payment' AS entity_type, payment_id AS entity_id, json_object(
        'p', to_json(p), 'o', to_json(o), 'dm', to_json(dm),
        'm', to_json(struct_pack(score, ip_network_score, ip_identity_score, ip_is_proxy))) AS record
    FROM payments p
    JOIN payment_facts USING (payment_id)
    LEFT JOIN organizations o ON o.org_id = p.org_id
    LEFT JOIN delivery_methods dm ON dm.delivery_method_id = p.delivery_method_id
    UNION ALL
    SELECT 'organization', org_id::VARCHAR, json_object('o', to_json(o)) FROM organizations o
), texts AS (
    SELECT entity_type, entity_id, field, field_type, record ->> ('$.' || field) AS text FROM stored, field_types
)
SELECT *,
    CASE field_type
        WHEN 'number' THEN text::DOUBLE
        WHEN 'boolean' THEN text::BOOLEAN::INT
        WHEN 'time' THEN epoch_us(text::TIMESTAMPTZ)
    END AS number,
    CASE field_type WHEN 'list' THEN text::JSON::VARCHAR[] END AS items
FROM texts
