-- Segment sums of each account's as_of day.
SELECT a.account_id, a.as_of,
       coalesce(sum(f.spending), 0)::DECIMAL(28,2) AS spend_all,
       coalesce(sum(f.num_dev), 0)::BIGINT AS num_dev_all,
       coalesce(sum(f.price), 0)::DECIMAL(28,2) AS price_all,
       coalesce(sum(f.price) FILTER (WHERE f.channel_type = '广告'), 0)::DECIMAL(28,2) AS price_ad,
       coalesce(sum(f.price) FILTER (WHERE f.channel_type = '自然'), 0)::DECIMAL(28,2) AS price_or,
       coalesce(sum(f.num_dev) FILTER (WHERE f.channel_type = '自然'), 0)::BIGINT AS num_dev_or,
       coalesce(sum(f.num_dev) FILTER (WHERE f.channel_name = '商务'), 0)::BIGINT AS num_dev_bu,
       coalesce(sum(f.num_dev) FILTER (WHERE f.region = '中东T1'), 0)::BIGINT AS num_dev_core,
       coalesce(sum(f.num_dev) FILTER (WHERE f.region = '中东T1' AND f.channel_type = '自然'), 0)::BIGINT AS num_dev_or_core
FROM as_of_dates a LEFT JOIN facts f ON f.account_id = a.account_id AND f.dates = a.as_of
GROUP BY a.account_id, a.as_of
