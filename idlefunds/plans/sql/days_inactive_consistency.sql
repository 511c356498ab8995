-- Rows whose days_inactive differs from balance_date minus the last-transaction date.
SELECT fox_id, balance_date, max_transaction_created_at, days_inactive,
       CAST(balance_date - CAST(max_transaction_created_at AS DATE) AS INTEGER) AS expected_days,
       CAST(days_inactive - (balance_date - CAST(max_transaction_created_at AS DATE)) AS INTEGER) AS difference
FROM active_inactive_accounts_balance
WHERE balance_date IS NOT NULL AND max_transaction_created_at IS NOT NULL AND days_inactive IS NOT NULL
  AND days_inactive <> balance_date - CAST(max_transaction_created_at AS DATE)
