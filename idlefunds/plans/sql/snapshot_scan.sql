-- The snapshot table as delivered.
SELECT fox_id, balance_date, max_transaction_created_at, days_inactive, balance, loaded_at FROM active_inactive_accounts_balance
