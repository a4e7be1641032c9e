-- Cumulative ROI and paying rate of each weekly cohort.
SELECT account_id, dates AS act_weeks, channel_type, spending, num_dev,
  CASE WHEN spending <> 0 THEN cum_price_week1::DOUBLE / spending::DOUBLE END AS roi_week1,
  CASE WHEN spending <> 0 THEN cum_price_week2::DOUBLE / spending::DOUBLE END AS roi_week2,
  CASE WHEN spending <> 0 THEN cum_price_week3::DOUBLE / spending::DOUBLE END AS roi_week3,
  CASE WHEN spending <> 0 THEN cum_price_week4::DOUBLE / spending::DOUBLE END AS roi_week4,
  CASE WHEN spending <> 0 THEN cum_price_week5::DOUBLE / spending::DOUBLE END AS roi_week5,
  CASE WHEN num_dev <> 0 THEN cum_rech_ndev_week1::DOUBLE / num_dev END AS pay_rate_week1,
  CASE WHEN num_dev <> 0 THEN cum_rech_ndev_week2::DOUBLE / num_dev END AS pay_rate_week2,
  CASE WHEN num_dev <> 0 THEN cum_rech_ndev_week3::DOUBLE / num_dev END AS pay_rate_week3,
  CASE WHEN num_dev <> 0 THEN cum_rech_ndev_week4::DOUBLE / num_dev END AS pay_rate_week4,
  CASE WHEN num_dev <> 0 THEN cum_rech_ndev_week5::DOUBLE / num_dev END AS pay_rate_week5
FROM current_export WHERE category = 'weekly'
