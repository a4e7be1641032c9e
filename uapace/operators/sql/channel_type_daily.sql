-- Spend, volume and revenue per account, channel type and day.
SELECT account_id, channel_type, dates,
       coalesce(sum(spending), 0)::DECIMAL(28,2) AS spending, coalesce(sum(num_dev), 0)::BIGINT AS num_dev,
       coalesce(sum(price), 0)::DECIMAL(28,2) AS price
FROM facts WHERE channel_type IS NOT NULL GROUP BY ALL
