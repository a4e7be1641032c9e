-- Bounds and length of the month before the as-of month.
SELECT account_id,
       (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE AS last_month_start,
       (date_trunc('month', as_of) - INTERVAL 1 DAY)::DATE AS last_month_end,
       dayofmonth((date_trunc('month', as_of) - INTERVAL 1 DAY)::DATE)::INTEGER AS last_month_days
FROM as_of_dates
