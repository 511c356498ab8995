-- Each band's share of the eligible users and balance on 2022-05-29.
WITH per_band AS (
    SELECT CASE WHEN days_inactive BETWEEN -1 AND 90 THEN 'A. Ativos 90 dias' WHEN days_inactive BETWEEN 91 AND 180 THEN 'B. 91-180 dias inativos' WHEN days_inactive BETWEEN 181 AND 360 THEN 'C. 181-360 dias inativos' WHEN days_inactive > 360 THEN 'D. 361+ dias inativos' END AS categoria, count(fox_id) AS u, sum(balance) AS b
    FROM active_inactive_accounts_balance
    WHERE balance_date = DATE '2022-05-29' AND max_transaction_created_at IS NOT NULL
    GROUP BY ALL
)
SELECT categoria,
       CAST(u AS DOUBLE) / NULLIF(CAST(sum(u) OVER () AS DOUBLE), 0) AS user_share,
       CAST(b AS DOUBLE) / NULLIF(CAST(sum(b) OVER () AS DOUBLE), 0) AS balance_share
FROM per_band
