-- Gross revenue per period with the elapsed day count.
SELECT account_id, channel_type AS month_category, try_cast(dates AS INTEGER) AS now_days,
       num_rech_dev, price AS month_price
FROM current_export
WHERE category = 'month_amount' AND channel_type IS DISTINCT FROM 'last_year_month'
