-- Snapshot derived from the register and ledger for every delivered snapshot date.
WITH final AS (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1),
posted AS (SELECT * FROM final WHERE status = 'posted' AND fox_id IS NOT NULL AND amount IS NOT NULL),
dates AS (SELECT DISTINCT balance_date AS d FROM active_inactive_accounts_balance WHERE balance_date IS NOT NULL),
grid AS (SELECT a.fox_id, d.d FROM wallet_accounts a JOIN dates d ON a.created_at < d.d + INTERVAL 1 DAY),
derived AS (
    SELECT g.fox_id, g.d AS balance_date, max(p.created_at) AS max_transaction_created_at,
           CAST(g.d - CAST(max(p.created_at) AS DATE) AS INTEGER) AS days_inactive,
           CAST(coalesce(sum(p.amount), 0) AS DECIMAL(19, 2)) AS balance
    FROM grid g LEFT JOIN posted p ON p.fox_id = g.fox_id AND p.created_at < g.d + INTERVAL 1 DAY
    GROUP BY g.fox_id, g.d
)
SELECT * FROM derived
