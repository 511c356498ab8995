-- Band-D users and exact money per snapshot date and home region (NULL region for unknown or missing ids).
SELECT s.balance_date, a.home_region,
       count(s.fox_id) AS dormant_users,
       CAST(coalesce(sum(s.balance), 0) AS DECIMAL(29, 2)) AS dormant_balance
FROM active_inactive_accounts_balance s
LEFT JOIN wallet_accounts a ON a.fox_id = s.fox_id
WHERE s.balance_date IS NOT NULL AND s.max_transaction_created_at IS NOT NULL AND s.days_inactive > 360
GROUP BY ALL
