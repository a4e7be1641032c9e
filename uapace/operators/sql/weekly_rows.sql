-- Weekly activation cohort rows.
SELECT account_id, dates AS act_weeks, channel_type, spending, num_dev, num_rech_dev, price,
       cum_rech_ndev_week1, cum_rech_ndev_week2, cum_rech_ndev_week3, cum_rech_ndev_week4, cum_rech_ndev_week5,
       cum_price_week1, cum_price_week2, cum_price_week3, cum_price_week4, cum_price_week5
FROM current_export WHERE category = 'weekly'
