-- Per date, rows of accounts that never transacted.
SELECT balance_date, count(*) AS rows,
       count(CASE WHEN balance > 0 THEN 1 END) AS funded_rows,
       CAST(sum(balance) AS DECIMAL(29, 2)) AS balance_total
FROM active_inactive_accounts_balance
WHERE balance_date IS NOT NULL AND max_transaction_created_at IS NULL
GROUP BY balance_date
