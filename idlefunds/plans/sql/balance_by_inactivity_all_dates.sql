-- Inactivity report for every snapshot date: 64-bit totals, NULL average when no user is funded.
WITH per_band AS (
    SELECT balance_date,
           CASE WHEN days_inactive BETWEEN -1 AND 90 THEN 'A. Ativos 90 dias' WHEN days_inactive BETWEEN 91 AND 180 THEN 'B. 91-180 dias inativos' WHEN days_inactive BETWEEN 181 AND 360 THEN 'C. 181-360 dias inativos' WHEN days_inactive > 360 THEN 'D. 361+ dias inativos' END AS categoria,
           count(fox_id) AS total_usuarios,
           count(CASE WHEN balance > 0 THEN fox_id END) AS usuarios_com_saldo,
           sum(balance) AS s
    FROM active_inactive_accounts_balance
    WHERE balance_date IS NOT NULL AND max_transaction_created_at IS NOT NULL
    GROUP BY ALL
)
SELECT balance_date, categoria, total_usuarios, usuarios_com_saldo,
       CAST(round(s, 0) AS BIGINT) AS saldo_total,
       CAST(CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + usuarios_com_saldo) // (2 * NULLIF(usuarios_com_saldo, 0))) AS DECIMAL(38, 0)) / 100 AS DECIMAL(19, 2)) AS saldo_medio
FROM per_band
ORDER BY balance_date, categoria NULLS LAST
