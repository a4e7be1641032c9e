-- Row keys restated by a later batch, with the newest-minus-oldest change of the sums.
WITH versions AS (
  SELECT account_id, category, dates, channel_type, channel_name, region, exported_at,
         coalesce(sum(spending), 0) AS spending, coalesce(sum(num_dev), 0) AS num_dev,
         coalesce(sum(price), 0) AS price
  FROM (SELECT DISTINCT * FROM valid_export) GROUP BY ALL)
SELECT account_id, category, dates, channel_type, channel_name, region,
       count(*)::BIGINT AS n_versions,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
       (arg_max(spending, exported_at) - arg_min(spending, exported_at))::DECIMAL(28,2) AS spending_change,
       (arg_max(num_dev, exported_at) - arg_min(num_dev, exported_at))::BIGINT AS num_dev_change,
       (arg_max(price, exported_at) - arg_min(price, exported_at))::DECIMAL(28,2) AS price_change
FROM versions
GROUP BY account_id, category, dates, channel_type, channel_name, region
HAVING count(*) >= 2
