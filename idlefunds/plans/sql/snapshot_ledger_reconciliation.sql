-- Delivered versus ledger-derived snapshot rows for 2022-05-29 that differ.
WITH final AS (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1),
posted AS (SELECT * FROM final WHERE status = 'posted' AND fox_id IS NOT NULL AND amount IS NOT NULL),
dates AS (SELECT DATE '2022-05-29' AS d),
grid AS (SELECT a.fox_id, d.d FROM wallet_accounts a JOIN dates d ON a.created_at < d.d + INTERVAL 1 DAY),
derived AS (
    SELECT g.fox_id, g.d AS balance_date, max(p.created_at) AS max_transaction_created_at,
           CAST(g.d - CAST(max(p.created_at) AS DATE) AS INTEGER) AS days_inactive,
           CAST(coalesce(sum(p.amount), 0) AS DECIMAL(19, 2)) AS balance
    FROM grid g LEFT JOIN posted p ON p.fox_id = g.fox_id AND p.created_at < g.d + INTERVAL 1 DAY
    GROUP BY g.fox_id, g.d
)
, delivered AS (SELECT * FROM (SELECT * FROM active_inactive_accounts_balance WHERE fox_id IS NOT NULL AND balance_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY fox_id, balance_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, max_transaction_created_at DESC NULLS LAST, days_inactive DESC NULLS LAST) = 1) WHERE balance_date = DATE '2022-05-29')
SELECT coalesce(l.fox_id, r.fox_id) AS fox_id,
       CASE WHEN r.fox_id IS NULL THEN 'only_snapshot' WHEN l.fox_id IS NULL THEN 'only_ledger' ELSE 'balance_mismatch' END AS outcome,
       l.balance AS snapshot_balance, r.balance AS ledger_balance,
       CAST(l.balance - r.balance AS DECIMAL(20, 2)) AS difference,
       CASE WHEN l.fox_id IS NOT NULL AND r.fox_id IS NOT NULL
            THEN l.max_transaction_created_at IS DISTINCT FROM r.max_transaction_created_at END AS last_tx_differs
FROM delivered l FULL OUTER JOIN derived r ON l.fox_id = r.fox_id
WHERE l.fox_id IS NULL OR r.fox_id IS NULL OR l.balance IS DISTINCT FROM r.balance
