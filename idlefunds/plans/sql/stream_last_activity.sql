-- Per account over posted final versions: last creation time, count and exact balance.
SELECT fox_id, max(created_at) AS last_transaction_at, count(DISTINCT transaction_id) AS posted_count,
       CAST(sum(amount) AS DECIMAL(29, 2)) AS posted_balance
FROM (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1)
WHERE status = 'posted' AND fox_id IS NOT NULL AND amount IS NOT NULL
GROUP BY fox_id
