-- The accounts that each known payer pays into.
SELECT DISTINCT org_id, account_ref FROM delivery_methods JOIN organizations USING (org_id) WHERE account_ref <> ''
