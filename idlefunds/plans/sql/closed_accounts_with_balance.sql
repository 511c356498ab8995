-- Accounts closed by the end of the report day that still hold or owe money on it.
WITH current AS (
    SELECT * FROM active_inactive_accounts_balance WHERE balance_date = DATE '2022-05-29' AND fox_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fox_id
        ORDER BY loaded_at DESC NULLS LAST, balance DESC NULLS LAST, max_transaction_created_at DESC NULLS LAST, days_inactive DESC NULLS LAST
    ) = 1
)
SELECT fox_id, account_kind, closed_at, balance, max_transaction_created_at,
       coalesce(max_transaction_created_at > closed_at, false) AS used_after_closing
FROM current JOIN wallet_accounts USING (fox_id)
WHERE balance <> 0 AND closed_at < DATE '2022-05-30'
