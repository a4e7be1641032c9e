-- Month-to-date actuals per account, channel and region.
SELECT f.account_id, f.channel_name, f.region,
       coalesce(sum(spending), 0)::DECIMAL(28,2) AS spending,
       coalesce(sum(num_dev), 0)::BIGINT AS num_dev,
       coalesce(sum(num_rech_dev), 0)::BIGINT AS num_rech_dev,
       coalesce(sum(price), 0)::DECIMAL(28,2) AS price
FROM facts f JOIN as_of_dates a ON f.account_id = a.account_id
WHERE f.dates BETWEEN date_trunc('month', a.as_of)::DATE AND a.as_of
  AND f.channel_name IS NOT NULL AND f.region IS NOT NULL
GROUP BY f.account_id, f.channel_name, f.region
