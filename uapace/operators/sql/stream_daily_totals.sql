-- Daily totals per account over the current export, as the stream keeps them.
SELECT account_id, dates, spending, num_dev, price FROM daily_totals_base
