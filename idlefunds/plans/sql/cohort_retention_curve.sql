-- Per opening month and later month up to May 2022: accounts used and money held.
WITH final AS (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1),
posted AS (SELECT * FROM final WHERE status = 'posted' AND fox_id IS NOT NULL AND amount IS NOT NULL),
register AS (SELECT fox_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month FROM wallet_accounts WHERE created_at < DATE '2022-06-01'),
grid AS (
    SELECT cohort_month, count(*) AS accounts, CAST(unnest(generate_series(cohort_month, DATE '2022-05-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM register GROUP BY cohort_month
),
lines AS (SELECT r.cohort_month, p.* FROM posted p JOIN register r ON p.fox_id = r.fox_id)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since_opening, g.accounts,
       count(DISTINCT l.fox_id) FILTER (WHERE l.created_at >= g.month) AS active_accounts,
       count(DISTINCT l.fox_id) FILTER (WHERE l.created_at >= g.month) / g.accounts AS active_share,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(29, 2)) AS balance_total
FROM grid g LEFT JOIN lines l ON l.cohort_month = g.cohort_month AND l.created_at < g.month + INTERVAL 1 MONTH
GROUP BY g.cohort_month, g.month, g.accounts
