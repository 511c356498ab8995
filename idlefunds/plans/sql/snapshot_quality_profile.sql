-- Per snapshot date (NULL date included): rows and defect counts.
WITH keys AS (
    SELECT balance_date, fox_id,
           count(DISTINCT balance) + max(CASE WHEN balance IS NULL THEN 1 ELSE 0 END) AS balances
    FROM active_inactive_accounts_balance
    WHERE fox_id IS NOT NULL AND balance_date IS NOT NULL
    GROUP BY ALL
), restated AS (
    SELECT balance_date, count(*) AS restated_keys FROM keys WHERE balances > 1 GROUP BY ALL
), distinct_rows AS (
    SELECT balance_date, count(*) AS n
    FROM (SELECT DISTINCT * FROM active_inactive_accounts_balance)
    GROUP BY ALL
), base AS (
    SELECT balance_date,
           count(*) AS rows,
           count(*) FILTER (WHERE fox_id IS NULL) AS null_fox_id,
           count(*) FILTER (WHERE max_transaction_created_at IS NULL) AS null_last_tx,
           count(*) FILTER (WHERE days_inactive IS NULL) AS null_days_inactive,
           count(*) FILTER (WHERE balance IS NULL) AS null_balance,
           count(*) FILTER (WHERE days_inactive < -1) AS below_band_range,
           count(*) FILTER (WHERE balance < 0) AS negative_balance,
           count(*) FILTER (WHERE balance = 0) AS zero_balance
    FROM active_inactive_accounts_balance
    GROUP BY ALL
)
SELECT b.balance_date, b.rows, b.null_fox_id, b.null_last_tx, b.null_days_inactive, b.null_balance,
       b.rows - d.n AS repeated_rows, coalesce(r.restated_keys, 0) AS restated_keys,
       b.below_band_range, b.negative_balance, b.zero_balance
FROM base b
JOIN distinct_rows d ON d.balance_date IS NOT DISTINCT FROM b.balance_date
LEFT JOIN restated r ON r.balance_date IS NOT DISTINCT FROM b.balance_date
