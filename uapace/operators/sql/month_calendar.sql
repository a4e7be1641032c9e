-- The month of each account's as_of.
SELECT account_id, as_of, date_trunc('month', as_of)::DATE AS month_start, last_day(as_of) AS month_end,
       day(last_day(as_of))::INT AS days_in_month, (last_day(as_of) - as_of)::INT AS days_left,
       (as_of + 1)::DATE AS first_forecast_day, day(as_of)::DOUBLE / day(last_day(as_of)) AS time_progress
FROM as_of_dates
