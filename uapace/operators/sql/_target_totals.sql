-- Monthly plan totals and target ROIs of the as-of month.
SELECT account_id, month_spend_target, month_ndev_target, month_price_target,
       ad_price_target, or_price_target,
       CASE WHEN month_spend_target <> 0 THEN month_price_target::DOUBLE / month_spend_target::DOUBLE END AS month_ROI_target,
       CASE WHEN month_spend_target <> 0 THEN ad_price_target::DOUBLE / month_spend_target::DOUBLE END AS ad_ROI_target
FROM (SELECT account_id,
             coalesce(sum(month_spend), 0)::DECIMAL(28,2) AS month_spend_target,
             coalesce(sum(month_ndev), 0)::BIGINT AS month_ndev_target,
             coalesce(sum(month_price), 0)::DECIMAL(28,2) AS month_price_target,
             coalesce(sum(month_price) FILTER (WHERE channel_name IS DISTINCT FROM '自然渠道'), 0)::DECIMAL(28,2) AS ad_price_target,
             coalesce(sum(month_price) FILTER (WHERE channel_name = '自然渠道'), 0)::DECIMAL(28,2) AS or_price_target
      FROM this_month_plan GROUP BY account_id) t
