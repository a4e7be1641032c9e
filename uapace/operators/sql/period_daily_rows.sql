-- Daily rows of this month, last month and last year's month.
SELECT account_id, category AS month_category, day AS dates, channel_type, spending, num_dev, price
FROM current_export WHERE category IN ('this_month', 'last_month', 'last_year_month')
