-- Funded accounts more than 360 days inactive on 2022-05-29, with register attributes.
WITH latest AS (SELECT * FROM active_inactive_accounts_balance WHERE fox_id IS NOT NULL AND balance_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY fox_id, balance_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, max_transaction_created_at DESC NULLS LAST, days_inactive DESC NULLS LAST) = 1)
SELECT l.fox_id, l.balance, l.days_inactive, l.max_transaction_created_at,
       a.account_kind, lower(trim(a.account_status)) AS account_status
FROM latest l LEFT JOIN wallet_accounts a ON a.fox_id = l.fox_id
WHERE l.balance_date = DATE '2022-05-29' AND l.max_transaction_created_at IS NOT NULL
  AND l.days_inactive > 360 AND l.balance > 0
