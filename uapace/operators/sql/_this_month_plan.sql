-- Channel plan rows of each account's as-of month.
SELECT p.* FROM plan_channels p JOIN as_of_dates a
  ON p.account_id = a.account_id AND p.plan_month = date_trunc('month', a.as_of)::DATE
