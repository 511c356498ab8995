-- Per snapshot date, users and money in band D and the change from the previous date.
WITH per_date AS (
    SELECT balance_date,
           count(CASE WHEN max_transaction_created_at IS NOT NULL AND days_inactive > 360 THEN fox_id END) AS dormant_users,
           CAST(coalesce(sum(CASE WHEN max_transaction_created_at IS NOT NULL AND days_inactive > 360 THEN balance END), 0) AS DECIMAL(29, 2)) AS dormant_balance
    FROM active_inactive_accounts_balance
    WHERE balance_date IS NOT NULL
    GROUP BY balance_date
)
SELECT balance_date, dormant_users, dormant_balance,
       CAST(dormant_balance - lag(dormant_balance) OVER (ORDER BY balance_date) AS DECIMAL(30, 2)) AS change
FROM per_date
