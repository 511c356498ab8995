-- Band total per funded user, rounded to cents.
SELECT categoria, CAST(CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + f) // (2 * NULLIF(f, 0))) AS DECIMAL(38, 0)) / 100 AS DECIMAL(19, 2)) AS saldo_medio FROM (SELECT CASE WHEN days_inactive BETWEEN -1 AND 90 THEN 'A. Ativos 90 dias' WHEN days_inactive BETWEEN 91 AND 180 THEN 'B. 91-180 dias inativos' WHEN days_inactive BETWEEN 181 AND 360 THEN 'C. 181-360 dias inativos' WHEN days_inactive > 360 THEN 'D. 361+ dias inativos' END AS categoria, count(*) AS n, count(fox_id) AS u, count(CASE WHEN balance > 0 THEN fox_id END) AS f, sum(balance) AS s FROM active_inactive_accounts_balance WHERE balance_date = DATE '2022-05-29' AND max_transaction_created_at IS NOT NULL GROUP BY 1)
