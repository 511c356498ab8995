-- Inactivity report for 2022-05-29 over the latest delivered version of each account's row.
WITH latest AS (SELECT * FROM active_inactive_accounts_balance WHERE fox_id IS NOT NULL AND balance_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY fox_id, balance_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, max_transaction_created_at DESC NULLS LAST, days_inactive DESC NULLS LAST) = 1),
per_band AS (
    SELECT CASE WHEN days_inactive BETWEEN -1 AND 90 THEN 'A. Ativos 90 dias' WHEN days_inactive BETWEEN 91 AND 180 THEN 'B. 91-180 dias inativos' WHEN days_inactive BETWEEN 181 AND 360 THEN 'C. 181-360 dias inativos' WHEN days_inactive > 360 THEN 'D. 361+ dias inativos' END AS categoria,
           count(fox_id) AS total_usuarios,
           count(CASE WHEN balance > 0 THEN fox_id END) AS usuarios_com_saldo,
           sum(balance) AS s
    FROM latest
    WHERE balance_date = DATE '2022-05-29' AND max_transaction_created_at IS NOT NULL
    GROUP BY ALL
)
SELECT categoria, total_usuarios, usuarios_com_saldo,
       CAST(round(s, 0) AS INTEGER) AS saldo_total,
       CAST(CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + usuarios_com_saldo) // (2 * NULLIF(usuarios_com_saldo, 0))) AS DECIMAL(38, 0)) / 100 AS DECIMAL(19, 2)) AS saldo_medio
FROM per_band
ORDER BY categoria NULLS LAST
