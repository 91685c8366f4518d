-- The fields that conditions can test.
SELECT unnest(fields) AS field, field_type FROM (VALUES
    ('number', ['p.org_id', 'p.amount', 'p.delivery_method_id', 'o.org_id', 'dm.delivery_method_id', 'dm.org_id',
                'm.score', 'm.ip_network_score', 'm.ip_identity_score']),
    ('time', ['p.created_at', 'p.scheduled_at', 'o.created_at', 'o.reviewed_at', 'dm.created_at']),
    ('boolean', ['p.is_financed', 'dm.is_verified', 'm.ip_is_proxy']),
    ('list', ['p.tags', 'o.risk_labels']),
    ('text', ['p.payment_id', 'p.create_origin', 'p.delivery_type', 'p.status', 'p.partner_name', 'p.memo',
              'p.model_result', 'o.company_name', 'o.create_origin', 'o.tax_id_type',
              'dm.routing_number', 'dm.account_ref', 'dm.contact_email'])
) AS types(field_type, fields)
