-- Eligible 2022-05-29 rows per 30-day inactivity bucket.
SELECT CAST(30 * floor(days_inactive / 30.0) AS INTEGER) AS bucket_start,
       count(*) AS rows,
       count(CASE WHEN balance > 0 THEN 1 END) AS funded_rows,
       CAST(sum(balance) AS DECIMAL(29, 2)) AS balance_total
FROM active_inactive_accounts_balance
WHERE balance_date = DATE '2022-05-29' AND max_transaction_created_at IS NOT NULL AND days_inactive IS NOT NULL
GROUP BY 1
