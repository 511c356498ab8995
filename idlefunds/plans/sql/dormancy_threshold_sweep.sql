-- Users, funded users and money beyond each threshold 0, 30, ..., 720 on 2022-05-29.
WITH eligible AS (
    SELECT * FROM active_inactive_accounts_balance
    WHERE balance_date = DATE '2022-05-29' AND max_transaction_created_at IS NOT NULL
), thresholds AS (SELECT CAST(30 * i AS INTEGER) AS threshold_days FROM range(25) t(i))
SELECT t.threshold_days,
       count(e.fox_id) AS users,
       count(CASE WHEN e.balance > 0 THEN e.fox_id END) AS funded_users,
       CAST(coalesce(sum(e.balance), 0) AS DECIMAL(29, 2)) AS balance_total
FROM thresholds t LEFT JOIN eligible e ON e.days_inactive > t.threshold_days
GROUP BY t.threshold_days
