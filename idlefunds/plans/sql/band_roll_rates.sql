-- Accounts and balances per (state before, state after) for every pair of consecutive snapshot dates,
-- with the share of the before-state's accounts that made each move.
WITH latest AS (SELECT * FROM active_inactive_accounts_balance WHERE fox_id IS NOT NULL AND balance_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY fox_id, balance_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, max_transaction_created_at DESC NULLS LAST, days_inactive DESC NULLS LAST) = 1),
dates AS (SELECT balance_date, row_number() OVER (ORDER BY balance_date) AS date_no FROM (SELECT DISTINCT balance_date FROM latest)),
pairs AS (SELECT a.balance_date AS from_date, b.balance_date AS to_date, b.date_no AS pair_no FROM dates a JOIN dates b ON b.date_no = a.date_no + 1),
st AS (
    SELECT l.fox_id, d.date_no, l.balance,
           CASE WHEN max_transaction_created_at IS NULL THEN 'never transacted'
                ELSE coalesce(CASE WHEN days_inactive BETWEEN -1 AND 90 THEN 'A. Ativos 90 dias' WHEN days_inactive BETWEEN 91 AND 180 THEN 'B. 91-180 dias inativos' WHEN days_inactive BETWEEN 181 AND 360 THEN 'C. 181-360 dias inativos' WHEN days_inactive > 360 THEN 'D. 361+ dias inativos' END, 'unbanded') END AS state
    FROM latest l JOIN dates d USING (balance_date)
),
moves AS (
    SELECT p.from_date, p.to_date, coalesce(a.state, 'absent') AS from_state, coalesce(b.state, 'absent') AS to_state,
           a.balance AS balance_before, b.balance AS balance_after
    FROM pairs p
    JOIN (SELECT * FROM (SELECT p.pair_no, a.fox_id AS fox_id FROM pairs p JOIN st a ON a.date_no = p.pair_no - 1
                         UNION SELECT p.pair_no, b.fox_id FROM pairs p JOIN st b ON b.date_no = p.pair_no)) k ON k.pair_no = p.pair_no
    LEFT JOIN st a ON a.fox_id = k.fox_id AND a.date_no = p.pair_no - 1
    LEFT JOIN st b ON b.fox_id = k.fox_id AND b.date_no = p.pair_no
),
counted AS (
    SELECT from_date, to_date, from_state, to_state, count(*) AS accounts,
           CAST(sum(balance_before) AS DECIMAL(29, 2)) AS from_balance,
           CAST(sum(balance_after) AS DECIMAL(29, 2)) AS to_balance
    FROM moves GROUP BY ALL
)
SELECT from_date, to_date, from_state, to_state, accounts, from_balance, to_balance,
       round(accounts / sum(accounts) OVER (PARTITION BY from_date, from_state), 6) AS roll_rate
FROM counted
