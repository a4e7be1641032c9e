-- As-of day per account: latest daily day, and latest this_month day.
SELECT account_id,
       max(day) FILTER (WHERE category = 'daily') AS as_of,
       max(day) FILTER (WHERE category = 'this_month') AS period_as_of
FROM current_export
GROUP BY account_id
HAVING max(day) FILTER (WHERE category = 'daily') IS NOT NULL
