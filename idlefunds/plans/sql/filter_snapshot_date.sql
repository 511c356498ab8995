-- Rows dated 2022-05-29.
SELECT fox_id, balance_date FROM active_inactive_accounts_balance WHERE balance_date = DATE '2022-05-29'
