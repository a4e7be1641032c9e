-- Spend, volume and revenue per account and day over all channels.
SELECT account_id, dates,
       coalesce(sum(spending), 0)::DECIMAL(28,2) AS spending,
       coalesce(sum(num_dev), 0)::BIGINT AS num_dev,
       coalesce(sum(price), 0)::DECIMAL(28,2) AS price
FROM facts GROUP BY account_id, dates
