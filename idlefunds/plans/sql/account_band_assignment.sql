-- Every eligible row of 2022-05-29 with its band and funded flag.
SELECT fox_id, days_inactive, balance, CASE WHEN days_inactive BETWEEN -1 AND 90 THEN 'A. Ativos 90 dias' WHEN days_inactive BETWEEN 91 AND 180 THEN 'B. 91-180 dias inativos' WHEN days_inactive BETWEEN 181 AND 360 THEN 'C. 181-360 dias inativos' WHEN days_inactive > 360 THEN 'D. 361+ dias inativos' END AS categoria, balance > 0 AS funded
FROM active_inactive_accounts_balance
WHERE balance_date = DATE '2022-05-29' AND max_transaction_created_at IS NOT NULL
