-- Seven-day spend, volume, organic volume and paid revenue targets per plan month.
SELECT account_id, plan_month,
       7 * coalesce(sum(spend_daily::DOUBLE), 0) AS week_spend,
       7 * coalesce(sum(ndev_daily), 0) AS week_ndev,
       7 * coalesce(sum(ndev_daily) FILTER (WHERE channel_name = '自然渠道'), 0) AS week_or_ndev,
       coalesce(sum(spend_daily::DOUBLE * 7 * week_ROI), 0) AS week_ad_price
FROM plan_channels GROUP BY account_id, plan_month
