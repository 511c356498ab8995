-- Accounts in bands A to C on 2022-04-30 and in band D on 2022-05-29.
WITH latest AS (SELECT * FROM active_inactive_accounts_balance WHERE fox_id IS NOT NULL AND balance_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY fox_id, balance_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, max_transaction_created_at DESC NULLS LAST, days_inactive DESC NULLS LAST) = 1),
st AS (
    SELECT fox_id, balance_date, balance, days_inactive,
           CASE WHEN max_transaction_created_at IS NOT NULL THEN CASE WHEN days_inactive BETWEEN -1 AND 90 THEN 'A. Ativos 90 dias' WHEN days_inactive BETWEEN 91 AND 180 THEN 'B. 91-180 dias inativos' WHEN days_inactive BETWEEN 181 AND 360 THEN 'C. 181-360 dias inativos' WHEN days_inactive > 360 THEN 'D. 361+ dias inativos' END END AS band
    FROM latest
)
SELECT a.fox_id, a.band AS from_band, a.balance AS balance_before, b.balance AS balance_after, b.days_inactive
FROM st a JOIN st b ON a.fox_id = b.fox_id
WHERE a.balance_date = DATE '2022-04-30' AND b.balance_date = DATE '2022-05-29'
  AND a.band IN ('A. Ativos 90 dias', 'B. 91-180 dias inativos', 'C. 181-360 dias inativos')
  AND b.band = 'D. 361+ dias inativos'
