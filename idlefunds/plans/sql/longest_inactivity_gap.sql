-- Per account, the longest quiet period up to 2022-05-29 including the current one.
WITH days AS (
    SELECT DISTINCT fox_id, CAST(created_at AS DATE) AS day FROM (SELECT * FROM (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1) WHERE status = 'posted' AND fox_id IS NOT NULL AND amount IS NOT NULL)
    WHERE created_at < TIMESTAMP '2022-05-30 00:00:00'
), gaps AS (
    SELECT fox_id, day, day - lag(day) OVER (PARTITION BY fox_id ORDER BY day) AS gap FROM days
), all_gaps AS (
    SELECT fox_id, gap, day AS ended, 0 AS is_current FROM gaps WHERE gap IS NOT NULL
    UNION ALL
    SELECT fox_id, DATE '2022-05-29' - max(day), NULL, 1 FROM days GROUP BY fox_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fox_id ORDER BY gap DESC, is_current, ended) AS rn FROM all_gaps
)
SELECT r.fox_id, CAST(r.gap AS INTEGER) AS longest_gap_days,
       CAST(c.gap AS INTEGER) AS current_gap_days, r.ended AS gap_ended_at
FROM ranked r JOIN all_gaps c ON c.fox_id = r.fox_id AND c.is_current = 1
WHERE r.rn = 1
