-- Accounts and dates delivered with more than one distinct balance: first versus latest.
WITH keyed AS (
    SELECT * FROM active_inactive_accounts_balance WHERE fox_id IS NOT NULL AND balance_date IS NOT NULL
), firsts AS (
    SELECT fox_id, balance_date, balance AS first_balance FROM keyed
    QUALIFY row_number() OVER (PARTITION BY fox_id, balance_date
        ORDER BY loaded_at, balance NULLS FIRST, max_transaction_created_at NULLS FIRST, days_inactive NULLS FIRST) = 1
), latests AS (
    SELECT fox_id, balance_date, balance AS latest_balance FROM keyed
    QUALIFY row_number() OVER (PARTITION BY fox_id, balance_date
        ORDER BY loaded_at DESC, balance DESC NULLS LAST, max_transaction_created_at DESC NULLS LAST, days_inactive DESC NULLS LAST) = 1
), stats AS (
    SELECT fox_id, balance_date,
           count(DISTINCT balance) + max(CASE WHEN balance IS NULL THEN 1 ELSE 0 END) AS balances,
           count(DISTINCT (loaded_at, balance)) AS versions,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS latest_loaded_at
    FROM keyed GROUP BY ALL
)
SELECT s.fox_id, s.balance_date, f.first_balance, l.latest_balance, s.versions, s.first_loaded_at, s.latest_loaded_at
FROM stats s JOIN firsts f USING (fox_id, balance_date) JOIN latests l USING (fox_id, balance_date)
WHERE s.balances > 1
