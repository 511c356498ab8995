-- Inactivity report for 2022-05-29 over the snapshot derived from the ledger.
WITH final AS (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1),
posted AS (SELECT * FROM final WHERE status = 'posted' AND fox_id IS NOT NULL AND amount IS NOT NULL),
dates AS (SELECT DATE '2022-05-29' AS d),
grid AS (SELECT a.fox_id, d.d FROM wallet_accounts a JOIN dates d ON a.created_at < d.d + INTERVAL 1 DAY),
derived AS (
    SELECT g.fox_id, g.d AS balance_date, max(p.created_at) AS max_transaction_created_at,
           CAST(g.d - CAST(max(p.created_at) AS DATE) AS INTEGER) AS days_inactive,
           CAST(coalesce(sum(p.amount), 0) AS DECIMAL(19, 2)) AS balance
    FROM grid g LEFT JOIN posted p ON p.fox_id = g.fox_id AND p.created_at < g.d + INTERVAL 1 DAY
    GROUP BY g.fox_id, g.d
)
, per_band AS (
    SELECT CASE WHEN days_inactive BETWEEN -1 AND 90 THEN 'A. Ativos 90 dias' WHEN days_inactive BETWEEN 91 AND 180 THEN 'B. 91-180 dias inativos' WHEN days_inactive BETWEEN 181 AND 360 THEN 'C. 181-360 dias inativos' WHEN days_inactive > 360 THEN 'D. 361+ dias inativos' END AS categoria,
           count(fox_id) AS total_usuarios,
           count(CASE WHEN balance > 0 THEN fox_id END) AS usuarios_com_saldo,
           sum(balance) AS s
    FROM derived
    WHERE max_transaction_created_at IS NOT NULL
    GROUP BY ALL
)
SELECT categoria, total_usuarios, usuarios_com_saldo,
       CAST(round(s, 0) AS INTEGER) AS saldo_total,
       CAST(CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + usuarios_com_saldo) // (2 * NULLIF(usuarios_com_saldo, 0))) AS DECIMAL(38, 0)) / 100 AS DECIMAL(19, 2)) AS saldo_medio
FROM per_band
ORDER BY categoria NULLS LAST
