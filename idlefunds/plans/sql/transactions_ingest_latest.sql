-- Current ledger: one final version per transaction, rows without account or amount left out.
SELECT transaction_id, fox_id, created_at, amount, transaction_type, status, channel, description, ingested_at
FROM (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1) WHERE fox_id IS NOT NULL AND amount IS NOT NULL
