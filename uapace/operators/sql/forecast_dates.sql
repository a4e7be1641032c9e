-- Days after as_of through month end.
SELECT account_id, d::DATE AS dates
FROM (SELECT account_id, unnest(generate_series(as_of + 1, last_day(as_of), INTERVAL 1 DAY)) AS d
      FROM as_of_dates WHERE as_of < last_day(as_of))
