-- Each plan row of the as-of month beside its month-to-date actuals.
SELECT p.account_id, p.channel_name, p.region, p.month_spend, p.month_ndev, p.month_price,
       p.month_ROI, p.week_ROI, p.retent_rate, c.spending, c.num_dev, c.num_rech_dev, c.price
FROM this_month_plan p LEFT JOIN channel_region_actuals_base c
  ON p.account_id = c.account_id AND p.channel_name = c.channel_name AND p.region = c.region
