-- Actuals of each edition week against its weekly targets.
WITH act AS (
  SELECT t.account_id, t.week_index,
         coalesce(sum(f.spending), 0)::DECIMAL(28,2) AS act_spend,
         coalesce(sum(f.num_dev), 0)::BIGINT AS act_ndev,
         coalesce(sum(f.num_dev) FILTER (WHERE f.channel_type = '自然'), 0)::BIGINT AS act_or_ndev,
         coalesce(sum(f.price) FILTER (WHERE f.channel_type = '广告'), 0)::DECIMAL(28,2) AS act_ad_price
  FROM weekly_targets_base t LEFT JOIN facts f
    ON f.account_id = t.account_id AND f.dates BETWEEN t.week_start AND t.week_start + 6
  GROUP BY t.account_id, t.week_index)
SELECT a.account_id, a.week_index, a.act_spend, a.act_ndev, a.act_or_ndev, a.act_ad_price,
       CASE WHEN t.week_spend <> 0 THEN a.act_spend::DOUBLE / t.week_spend END AS spend_complete,
       CASE WHEN t.week_ndev <> 0 THEN a.act_ndev::DOUBLE / t.week_ndev END AS ndev_complete,
       CASE WHEN t.week_or_ndev <> 0 THEN a.act_or_ndev::DOUBLE / t.week_or_ndev END AS or_ndev_complete,
       CASE WHEN t.week_ad_price <> 0 THEN a.act_ad_price::DOUBLE / t.week_ad_price END AS ad_price_complete
FROM act a JOIN weekly_targets_base t USING (account_id, week_index)
