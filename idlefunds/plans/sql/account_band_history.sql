-- The band of every account on every day since its first posting, reduced to unbroken runs.
WITH final AS (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1),
posted AS (SELECT * FROM final WHERE status = 'posted' AND fox_id IS NOT NULL AND amount IS NOT NULL),
days AS (SELECT fox_id, CAST(created_at AS DATE) AS day, sum(amount) AS amount FROM posted WHERE created_at < DATE '2022-05-30' GROUP BY ALL),
calendar AS (
    SELECT fox_id, CAST(unnest(generate_series(min(day), DATE '2022-05-29', INTERVAL 1 DAY)) AS DATE) AS day
    FROM days GROUP BY fox_id
),
state AS (
    SELECT c.fox_id, c.day, max(d.day) OVER w AS last_active, coalesce(sum(d.amount) OVER w, 0) AS balance
    FROM calendar c LEFT JOIN days d ON c.fox_id = d.fox_id AND c.day = d.day
    WINDOW w AS (PARTITION BY c.fox_id ORDER BY c.day)
),
labelled AS (
    SELECT *, CASE WHEN day - last_active <= 90 THEN 'A. Ativos 90 dias' WHEN day - last_active <= 180 THEN 'B. 91-180 dias inativos'
                   WHEN day - last_active <= 360 THEN 'C. 181-360 dias inativos' ELSE 'D. 361+ dias inativos' END AS categoria
    FROM state
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY fox_id ORDER BY day) - row_number() OVER (PARTITION BY fox_id, categoria ORDER BY day) AS run
    FROM labelled
)
SELECT fox_id, categoria, min(day) AS first_day, max(day) AS last_day, CAST(arg_max(balance, day) AS DECIMAL(29, 2)) AS balance_end
FROM runs GROUP BY fox_id, categoria, run
