-- Spend, volume, payers and revenue per account, channel and day.
SELECT account_id, channel_name, dates,
       coalesce(sum(spending), 0)::DECIMAL(28,2) AS spending, coalesce(sum(num_dev), 0)::BIGINT AS num_dev,
       coalesce(sum(num_rech_dev), 0)::BIGINT AS num_rech_dev, coalesce(sum(price), 0)::DECIMAL(28,2) AS price
FROM facts WHERE channel_name IS NOT NULL GROUP BY ALL
