-- Training series on a gap-free calendar, missing days filled with 0.
WITH bounds AS (
  SELECT t.account_id, t.series, min(t.dates) AS first_day, any_value(a.as_of) AS as_of
  FROM training t JOIN as_of_dates a USING (account_id) GROUP BY t.account_id, t.series),
spine AS (
  SELECT account_id, series, unnest(generate_series(first_day, as_of, INTERVAL 1 DAY))::DATE AS dates
  FROM bounds)
SELECT s.account_id, s.series, s.dates, coalesce(t.value, 0.0) AS value, t.value IS NULL AS filled
FROM spine s LEFT JOIN training t USING (account_id, series, dates)
