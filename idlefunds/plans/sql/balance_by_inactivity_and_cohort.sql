-- Inactivity report for 2022-05-29 split by opened_year from the account register.
WITH per_band AS (
    SELECT CAST(year(a.created_at) AS INTEGER) AS opened_year,
           CASE WHEN days_inactive BETWEEN -1 AND 90 THEN 'A. Ativos 90 dias' WHEN days_inactive BETWEEN 91 AND 180 THEN 'B. 91-180 dias inativos' WHEN days_inactive BETWEEN 181 AND 360 THEN 'C. 181-360 dias inativos' WHEN days_inactive > 360 THEN 'D. 361+ dias inativos' END AS categoria,
           count(s.fox_id) AS total_usuarios,
           count(CASE WHEN s.balance > 0 THEN s.fox_id END) AS usuarios_com_saldo,
           sum(s.balance) AS s
    FROM active_inactive_accounts_balance s
    LEFT JOIN wallet_accounts a ON a.fox_id = s.fox_id
    WHERE s.balance_date = DATE '2022-05-29' AND s.max_transaction_created_at IS NOT NULL
    GROUP BY ALL
)
SELECT opened_year, categoria, total_usuarios, usuarios_com_saldo,
       CAST(round(s, 0) AS BIGINT) AS saldo_total,
       CAST(CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + usuarios_com_saldo) // (2 * NULLIF(usuarios_com_saldo, 0))) AS DECIMAL(38, 0)) / 100 AS DECIMAL(19, 2)) AS saldo_medio
FROM per_band
