-- Final versions booked to no account or to accounts missing from the register.
SELECT fox_id, count(DISTINCT transaction_id) AS transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'posted'), 0) AS DECIMAL(29, 2)) AS posted_total,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1) f
WHERE fox_id IS NULL OR fox_id NOT IN (SELECT fox_id FROM wallet_accounts)
GROUP BY fox_id
