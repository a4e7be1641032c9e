-- Whether each account's month end is forecast.
SELECT account_id, bool_or(category = 'price') AS forecast_mode FROM current_export GROUP BY account_id
