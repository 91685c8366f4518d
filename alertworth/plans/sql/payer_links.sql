-- Every ordered pair of payers that share an account.
-- uses: payer_accounts
SELECT DISTINCT a.org_id, b.org_id AS neighbour
FROM payer_accounts a JOIN payer_accounts b USING (account_ref) WHERE a.org_id <> b.org_id
