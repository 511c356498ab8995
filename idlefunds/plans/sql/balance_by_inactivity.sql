-- Inactivity report for 2022-05-29: users, funded users, total and balance per funded user per band.
WITH eligible AS (
    SELECT fox_id, balance,
           CASE
               WHEN days_inactive BETWEEN -1 AND 90 THEN 'A. Ativos 90 dias'
               WHEN days_inactive BETWEEN 91 AND 180 THEN 'B. 91-180 dias inativos'
               WHEN days_inactive BETWEEN 181 AND 360 THEN 'C. 181-360 dias inativos'
               WHEN days_inactive > 360 THEN 'D. 361+ dias inativos'
           END AS categoria
    FROM active_inactive_accounts_balance
    WHERE balance_date = DATE '2022-05-29' AND max_transaction_created_at IS NOT NULL
), per_band AS (
    SELECT categoria,
           count(fox_id) AS total_usuarios,
           count(CASE WHEN balance > 0 THEN fox_id END) AS usuarios_com_saldo,
           sum(balance) AS s
    FROM eligible
    GROUP BY categoria
)
SELECT categoria,
       total_usuarios,
       usuarios_com_saldo,
       CAST(round(s, 0) AS INTEGER) AS saldo_total,
       CAST(CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + usuarios_com_saldo)
                            // (2 * NULLIF(usuarios_com_saldo, 0))) AS DECIMAL(38, 0)) / 100 AS DECIMAL(19, 2)) AS saldo_medio
FROM per_band
ORDER BY categoria NULLS LAST
