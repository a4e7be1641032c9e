-- Spend, volume and revenue per account, region and day.
SELECT account_id, region, dates,
       coalesce(sum(spending), 0)::DECIMAL(28,2) AS spending, coalesce(sum(num_dev), 0)::BIGINT AS num_dev,
       coalesce(sum(price), 0)::DECIMAL(28,2) AS price
FROM facts WHERE region IS NOT NULL GROUP BY ALL
