-- Attainment and actual ROI of each planned channel and region.
SELECT p.account_id, p.channel_name, p.region,
  CASE WHEN p.month_spend <> 0 THEN c.spending::DOUBLE / p.month_spend::DOUBLE END AS spend_complete,
  CASE WHEN p.month_ndev <> 0 THEN c.num_dev::DOUBLE / p.month_ndev::DOUBLE END AS ndev_complete,
  CASE WHEN p.month_price <> 0 THEN c.price::DOUBLE / p.month_price::DOUBLE END AS price_complete,
  CASE WHEN c.spending <> 0 THEN c.price::DOUBLE / c.spending::DOUBLE END AS actual_ROI,
  dayofmonth(a.as_of)::DOUBLE / dayofmonth(last_day(a.as_of))::DOUBLE AS time_progress
FROM this_month_plan p
LEFT JOIN channel_region_actuals_base c
  ON p.account_id = c.account_id AND p.channel_name = c.channel_name AND p.region = c.region
LEFT JOIN as_of_dates a ON p.account_id = a.account_id
