-- Inclusive range tests of the three bounded bands.
SELECT fox_id, balance_date, days_inactive,
       days_inactive BETWEEN -1 AND 90 AS in_band_1,
       days_inactive BETWEEN 91 AND 180 AS in_band_2,
       days_inactive BETWEEN 181 AND 360 AS in_band_3
FROM active_inactive_accounts_balance
