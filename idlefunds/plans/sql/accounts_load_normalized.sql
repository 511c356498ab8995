-- The account register with normalised status and consistency flags.
SELECT fox_id, created_at, account_kind, lower(trim(account_status)) AS account_status, closed_at, home_region,
       coalesce(lower(trim(account_status)) IN ('active', 'blocked', 'closed'), false) AS status_known,
       (closed_at IS NOT NULL) = coalesce(lower(trim(account_status)) = 'closed', false) AS closed_consistent
FROM wallet_accounts
