-- Weekly paid revenue target of each plan row.
SELECT account_id, plan_month, channel_name, region, spend_daily, week_ROI,
       spend_daily::DOUBLE * 7 * week_ROI AS week_ad_price
FROM plan_channels
