-- Export rows that pass validation, with the typed calendar day.
SELECT e.* EXCLUDE (reason),
       CASE WHEN e.category IN ('daily', 'this_month', 'last_month', 'last_year_month', 'price', 'spending')
            THEN CAST(try_strptime(e.dates, '%Y-%m-%d') AS DATE) END AS day
FROM flagged_export e
WHERE e.reason IS NULL
