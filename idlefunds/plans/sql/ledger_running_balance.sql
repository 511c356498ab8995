-- Every posted transaction with its place in the account's history and the balance after it.
WITH final AS (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1),
posted AS (SELECT * FROM final WHERE status = 'posted' AND fox_id IS NOT NULL AND amount IS NOT NULL)
SELECT fox_id, row_number() OVER w AS line_no, transaction_id, created_at, transaction_type, amount,
       CAST(sum(amount) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(29, 2)) AS balance_after
FROM posted
WINDOW w AS (PARTITION BY fox_id ORDER BY created_at, transaction_id)
