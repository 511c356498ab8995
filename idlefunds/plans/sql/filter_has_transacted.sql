-- Rows of accounts that transacted.
SELECT fox_id, balance_date, max_transaction_created_at FROM active_inactive_accounts_balance
WHERE max_transaction_created_at IS NOT NULL
