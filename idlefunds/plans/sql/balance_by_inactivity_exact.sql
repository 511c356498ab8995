-- Exact per-band decimal totals on 2022-05-29.
SELECT CASE WHEN days_inactive BETWEEN -1 AND 90 THEN 'A. Ativos 90 dias' WHEN days_inactive BETWEEN 91 AND 180 THEN 'B. 91-180 dias inativos' WHEN days_inactive BETWEEN 181 AND 360 THEN 'C. 181-360 dias inativos' WHEN days_inactive > 360 THEN 'D. 361+ dias inativos' END AS categoria,
       count(fox_id) AS total_usuarios,
       count(CASE WHEN balance > 0 THEN fox_id END) AS usuarios_com_saldo,
       CAST(sum(balance) AS DECIMAL(29, 2)) AS saldo_total_exact,
       CAST(coalesce(sum(CASE WHEN balance < 0 THEN balance END), 0) AS DECIMAL(29, 2)) AS negative_balance_total,
       count(CASE WHEN balance IS NULL THEN 1 END) AS rows_null_balance
FROM active_inactive_accounts_balance
WHERE balance_date = DATE '2022-05-29' AND max_transaction_created_at IS NOT NULL
GROUP BY ALL
