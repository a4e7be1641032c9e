-- Each edition week with the weekly plan totals of the month it takes its plan from.
WITH weeks AS (
  SELECT account_id, i::INTEGER AS week_index,
         ['本周', '前一周', '前两周', '前三周', '前四周'][i + 1] AS week_category,
         (period_as_of - (1 + 7 * i + isodow(period_as_of) - 1)::INTEGER) AS week_start,
         date_trunc('month', period_as_of)::DATE AS m
  FROM as_of_dates, range(0, 5) r(i) WHERE period_as_of IS NOT NULL)
SELECT w.account_id, w.week_index, w.week_category, w.week_start,
       CASE WHEN w.week_start + 3 < w.m THEN (w.m - INTERVAL 1 MONTH)::DATE ELSE w.m END AS plan_month,
       t.week_spend, t.week_ndev, t.week_or_ndev, t.week_ad_price
FROM weeks w LEFT JOIN weekly_plan_totals_base t
  ON t.account_id = w.account_id
 AND t.plan_month = CASE WHEN w.week_start + 3 < w.m THEN (w.m - INTERVAL 1 MONTH)::DATE ELSE w.m END
