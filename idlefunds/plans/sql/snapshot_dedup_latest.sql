-- One current row per (fox_id, balance_date): greatest loaded_at, then balance, last transaction, days (NULL lowest).
SELECT fox_id, balance_date, max_transaction_created_at, days_inactive, balance, loaded_at
FROM (SELECT * FROM active_inactive_accounts_balance WHERE fox_id IS NOT NULL AND balance_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY fox_id, balance_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, max_transaction_created_at DESC NULLS LAST, days_inactive DESC NULLS LAST) = 1)
