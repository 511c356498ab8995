-- Per created date: deliveries, those more than 24 hours late, their posted amount, the longest delay.
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS deliveries,
       count(*) FILTER (WHERE ingested_at > created_at + INTERVAL 24 HOUR) AS late_deliveries,
       CAST(coalesce(sum(amount) FILTER (WHERE ingested_at > created_at + INTERVAL 24 HOUR AND status = 'posted'), 0) AS DECIMAL(29, 2)) AS late_amount,
       max(CAST(trunc(epoch_us(ingested_at - created_at) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM wallet_transactions
GROUP BY ALL
