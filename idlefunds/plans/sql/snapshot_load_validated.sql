-- Loaded snapshot table: every delivered row that has a balance_date, unchanged.
SELECT fox_id, balance_date, max_transaction_created_at, days_inactive, balance, loaded_at
FROM active_inactive_accounts_balance
WHERE balance_date IS NOT NULL
