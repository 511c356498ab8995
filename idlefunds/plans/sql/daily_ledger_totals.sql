-- Posted money movement per created date and transaction type.
SELECT CAST(created_at AS DATE) AS created_date, transaction_type,
       count(DISTINCT transaction_id) AS transactions, count(DISTINCT fox_id) AS accounts,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(29, 2)) AS credit_total,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(29, 2)) AS debit_total,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) + coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(29, 2)) AS net_total
FROM (SELECT * FROM (SELECT * FROM wallet_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, (status <> 'pending') DESC, status DESC) = 1) WHERE status = 'posted' AND fox_id IS NOT NULL AND amount IS NOT NULL)
GROUP BY ALL
