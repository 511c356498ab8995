-- Account id when the balance is above zero.
SELECT fox_id, balance_date, balance, CASE WHEN balance > 0 THEN fox_id END AS funded_fox_id
FROM active_inactive_accounts_balance
