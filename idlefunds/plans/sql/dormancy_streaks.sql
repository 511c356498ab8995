-- For accounts in band D on 2022-05-29: consecutive snapshot dates in band D ending that day.
WITH latest AS (SELECT * FROM active_inactive_accounts_balance WHERE fox_id IS NOT NULL AND balance_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY fox_id, balance_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, max_transaction_created_at DESC NULLS LAST, days_inactive DESC NULLS LAST) = 1),
dates AS (
    SELECT balance_date, row_number() OVER (ORDER BY balance_date) AS n
    FROM (SELECT DISTINCT balance_date FROM active_inactive_accounts_balance
          WHERE balance_date IS NOT NULL AND balance_date <= DATE '2022-05-29')
), d_rows AS (
    SELECT l.fox_id, l.balance_date, l.balance, dt.n
    FROM latest l JOIN dates dt USING (balance_date)
    WHERE l.max_transaction_created_at IS NOT NULL AND l.days_inactive > 360
), target AS (
    SELECT fox_id, n AS last_n, balance FROM d_rows WHERE balance_date = DATE '2022-05-29'
), breaks AS (
    SELECT t.fox_id, max(dt.n) AS last_break
    FROM target t JOIN dates dt ON dt.n <= t.last_n
    LEFT JOIN d_rows r ON r.fox_id = t.fox_id AND r.n = dt.n
    WHERE r.fox_id IS NULL
    GROUP BY t.fox_id
)
SELECT t.fox_id, CAST(t.last_n - coalesce(b.last_break, 0) AS INTEGER) AS streak,
       (SELECT balance_date FROM dates WHERE n = coalesce(b.last_break, 0) + 1) AS streak_start,
       t.balance
FROM target t LEFT JOIN breaks b USING (fox_id)
