-- Every row compared with the report day literal.
SELECT fox_id, balance_date, CAST('2022-05-29' AS DATE) AS report_day, balance_date = CAST('2022-05-29' AS DATE) AS on_report_day
FROM active_inactive_accounts_balance
