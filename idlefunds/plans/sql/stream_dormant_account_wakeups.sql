-- Posted transactions dated more than 360 days after the account's preceding one.
WITH final AS (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1),
lines AS (
    SELECT *, CAST(CAST(created_at AS DATE) - CAST(lag(created_at) OVER w AS DATE) AS INTEGER) AS quiet_days,
           CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DECIMAL(29, 2)) AS balance_before
    FROM final WHERE status = 'posted' AND fox_id IS NOT NULL AND amount IS NOT NULL
    WINDOW w AS (PARTITION BY fox_id ORDER BY created_at, transaction_id)
)
SELECT transaction_id, fox_id, created_at, quiet_days, transaction_type, channel, amount, balance_before
FROM lines WHERE quiet_days > 360
