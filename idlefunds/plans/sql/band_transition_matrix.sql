-- Accounts and balances per (state on 2022-04-30, state on 2022-05-29).
WITH latest AS (SELECT * FROM active_inactive_accounts_balance WHERE fox_id IS NOT NULL AND balance_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY fox_id, balance_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, max_transaction_created_at DESC NULLS LAST, days_inactive DESC NULLS LAST) = 1),
st AS (
    SELECT fox_id, balance_date, balance,
           CASE WHEN max_transaction_created_at IS NULL THEN 'never transacted'
                ELSE coalesce(CASE WHEN days_inactive BETWEEN -1 AND 90 THEN 'A. Ativos 90 dias' WHEN days_inactive BETWEEN 91 AND 180 THEN 'B. 91-180 dias inativos' WHEN days_inactive BETWEEN 181 AND 360 THEN 'C. 181-360 dias inativos' WHEN days_inactive > 360 THEN 'D. 361+ dias inativos' END, 'unbanded') END AS state
    FROM latest WHERE balance_date IN (DATE '2022-04-30', DATE '2022-05-29')
), a AS (SELECT * FROM st WHERE balance_date = DATE '2022-04-30'),
   b AS (SELECT * FROM st WHERE balance_date = DATE '2022-05-29')
SELECT coalesce(a.state, 'absent') AS from_state, coalesce(b.state, 'absent') AS to_state,
       count(*) AS accounts,
       CAST(sum(a.balance) AS DECIMAL(29, 2)) AS from_balance,
       CAST(sum(b.balance) AS DECIMAL(29, 2)) AS to_balance
FROM a FULL OUTER JOIN b ON a.fox_id = b.fox_id
GROUP BY ALL
