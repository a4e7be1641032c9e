-- Channel plan rows: re-uploads counted once, the revenue sentinel and informational columns removed.
SELECT account_id, plan_month, channel_name, region, month_spend, month_ndev, month_price,
       spend_daily, ndev_daily, month_ROI, week_ROI, retent_rate
FROM (SELECT DISTINCT account_id, plan_month, channel_name, region, month_spend, month_ndev,
             month_price, spend_daily, ndev_daily, month_ROI, week_ROI, retent_rate, cpi,
             spend_share, ndev_share, price_share
      FROM month_plan) p
WHERE channel_name IS DISTINCT FROM '月流水'
