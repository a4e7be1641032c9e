-- Each planned channel and region against its plan's run rate for the elapsed days.
SELECT p.account_id, p.channel_name, p.region,
       dayofmonth(a.as_of)::INTEGER AS elapsed_days,
       coalesce(c.spending, 0)::DECIMAL(28,2) AS spending,
       p.spend_daily::DOUBLE * dayofmonth(a.as_of) AS expected_spend,
       CASE WHEN p.spend_daily::DOUBLE * dayofmonth(a.as_of) <> 0
            THEN coalesce(c.spending, 0)::DOUBLE / (p.spend_daily::DOUBLE * dayofmonth(a.as_of)) END AS spend_pace,
       coalesce(c.num_dev, 0)::BIGINT AS num_dev,
       p.ndev_daily * dayofmonth(a.as_of) AS expected_ndev,
       CASE WHEN p.ndev_daily * dayofmonth(a.as_of) <> 0
            THEN coalesce(c.num_dev, 0)::DOUBLE / (p.ndev_daily * dayofmonth(a.as_of)) END AS ndev_pace,
       coalesce(c.price, 0)::DECIMAL(28,2) AS price,
       p.month_price::DOUBLE * dayofmonth(a.as_of) / dayofmonth(last_day(a.as_of)) AS expected_price,
       CASE WHEN p.month_price::DOUBLE * dayofmonth(a.as_of) / dayofmonth(last_day(a.as_of)) <> 0
            THEN coalesce(c.price, 0)::DOUBLE / (p.month_price::DOUBLE * dayofmonth(a.as_of) / dayofmonth(last_day(a.as_of))) END AS price_pace
FROM this_month_plan p
JOIN as_of_dates a ON p.account_id = a.account_id
LEFT JOIN channel_region_actuals_base c
  ON p.account_id = c.account_id AND p.channel_name = c.channel_name AND p.region = c.region
