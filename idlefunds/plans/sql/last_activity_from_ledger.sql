-- Per account, last posted transaction and posted count as of the end of 2022-05-29.
SELECT fox_id, max(created_at) AS last_transaction_at, count(DISTINCT transaction_id) AS posted_count,
       CAST(DATE '2022-05-29' - CAST(max(created_at) AS DATE) AS INTEGER) AS days_inactive
FROM (SELECT * FROM (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1) WHERE status = 'posted' AND fox_id IS NOT NULL AND amount IS NOT NULL)
WHERE created_at < TIMESTAMP '2022-05-30 00:00:00'
GROUP BY fox_id
