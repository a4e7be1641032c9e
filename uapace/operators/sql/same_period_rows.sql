-- Upstream same-elapsed-period totals per period label.
SELECT account_id, dates AS month_category, channel_type, spending, num_dev, num_rech_dev, price
FROM current_export WHERE category = 'now_month'
