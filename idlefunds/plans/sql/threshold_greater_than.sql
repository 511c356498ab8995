-- Strict comparisons: over 360 days, balance above zero.
SELECT fox_id, balance_date, days_inactive, balance, days_inactive > 360 AS over_360_days, balance > 0 AS funded
FROM active_inactive_accounts_balance
