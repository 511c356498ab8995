-- Eligible rows of 2022-05-29.
SELECT fox_id, balance_date, max_transaction_created_at FROM active_inactive_accounts_balance WHERE balance_date = DATE '2022-05-29' AND max_transaction_created_at IS NOT NULL
