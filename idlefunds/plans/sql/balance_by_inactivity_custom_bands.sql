-- Inactivity report for 2022-05-29 with the bands of set 'dormancy'; lowest band_order wins.
WITH eligible AS (
    SELECT row_number() OVER () AS rid, fox_id, balance, days_inactive
    FROM active_inactive_accounts_balance
    WHERE balance_date = DATE '2022-05-29' AND max_transaction_created_at IS NOT NULL
), labelled AS (
    SELECT e.rid, any_value(e.fox_id) AS fox_id, any_value(e.balance) AS balance,
           arg_min(b.band_label, b.band_order) AS categoria, min(b.band_order) AS band_order
    FROM eligible e
    LEFT JOIN inactivity_bands b
      ON b.band_set = 'dormancy' AND e.days_inactive >= b.min_days
     AND (b.max_days IS NULL OR e.days_inactive <= b.max_days)
    GROUP BY e.rid
), per_band AS (
    SELECT categoria, min(band_order) AS band_order,
           count(fox_id) AS total_usuarios,
           count(CASE WHEN balance > 0 THEN fox_id END) AS usuarios_com_saldo,
           sum(balance) AS s
    FROM labelled GROUP BY categoria
)
SELECT categoria, total_usuarios, usuarios_com_saldo,
       CAST(round(s, 0) AS INTEGER) AS saldo_total,
       CAST(CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + usuarios_com_saldo) // (2 * NULLIF(usuarios_com_saldo, 0))) AS DECIMAL(38, 0)) / 100 AS DECIMAL(19, 2)) AS saldo_medio
FROM per_band
ORDER BY band_order NULLS LAST
