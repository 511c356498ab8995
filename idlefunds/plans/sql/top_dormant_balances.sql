-- The 100 largest band-D balances on 2022-05-29, one per account.
WITH best AS (
    SELECT fox_id, balance, days_inactive
    FROM active_inactive_accounts_balance
    WHERE balance_date = DATE '2022-05-29' AND max_transaction_created_at IS NOT NULL
      AND days_inactive > 360 AND fox_id IS NOT NULL AND balance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fox_id ORDER BY balance DESC, days_inactive DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY balance DESC, fox_id) AS INTEGER) AS rank, fox_id, balance, days_inactive
FROM best
ORDER BY rank
LIMIT 100
