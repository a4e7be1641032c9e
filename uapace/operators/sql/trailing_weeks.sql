-- The five Sunday-to-Saturday weeks of the weekly edition.
SELECT account_id, i::INTEGER AS week_index,
       ['本周', '前一周', '前两周', '前三周', '前四周'][i + 1] AS week_category,
       (period_as_of - (1 + 7 * i + isodow(period_as_of) - 1)::INTEGER) AS week_start,
       (period_as_of - (1 + 7 * i + isodow(period_as_of) - 1)::INTEGER + 6) AS week_end
FROM as_of_dates, range(0, 5) r(i)
WHERE period_as_of IS NOT NULL
