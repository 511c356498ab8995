-- Per snapshot date: rows, register accounts opened by then, missing ones, unknown and NULL ids.
WITH dates AS (SELECT DISTINCT balance_date FROM active_inactive_accounts_balance WHERE balance_date IS NOT NULL)
SELECT d.balance_date,
       (SELECT count(*) FROM active_inactive_accounts_balance s WHERE s.balance_date = d.balance_date) AS rows,
       (SELECT count(*) FROM wallet_accounts a WHERE CAST(a.created_at AS DATE) <= d.balance_date) AS register_accounts,
       (SELECT count(*) FROM wallet_accounts a WHERE CAST(a.created_at AS DATE) <= d.balance_date
          AND NOT EXISTS (SELECT 1 FROM active_inactive_accounts_balance s
                          WHERE s.balance_date = d.balance_date AND s.fox_id = a.fox_id)) AS missing_accounts,
       (SELECT count(DISTINCT s.fox_id) FROM active_inactive_accounts_balance s
          WHERE s.balance_date = d.balance_date AND s.fox_id IS NOT NULL
            AND s.fox_id NOT IN (SELECT fox_id FROM wallet_accounts)) AS unknown_ids,
       (SELECT count(*) FROM active_inactive_accounts_balance s
          WHERE s.balance_date = d.balance_date AND s.fox_id IS NULL) AS null_ids
FROM dates d
