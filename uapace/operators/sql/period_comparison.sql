-- This month to date against the same days of last month and last year, by channel type.
WITH sums AS (
  SELECT c.account_id, c.category AS month_category, c.channel_type,
         coalesce(sum(c.spending), 0)::DECIMAL(28,2) AS spending,
         coalesce(sum(c.num_dev), 0)::BIGINT AS num_dev,
         coalesce(sum(c.price), 0)::DECIMAL(28,2) AS price
  FROM current_export c JOIN as_of_dates a ON c.account_id = a.account_id
  WHERE c.category IN ('this_month', 'last_month', 'last_year_month')
    AND a.period_as_of IS NOT NULL AND c.channel_type IS NOT NULL
    AND dayofmonth(c.day) <= dayofmonth(a.period_as_of)
  GROUP BY ALL)
SELECT s.*,
  CASE WHEN s.month_category <> 'this_month' AND s.spending <> 0 THEN t.spending::DOUBLE / s.spending::DOUBLE - 1 END AS spending_vs_this,
  CASE WHEN s.month_category <> 'this_month' AND s.price <> 0 THEN t.price::DOUBLE / s.price::DOUBLE - 1 END AS price_vs_this
FROM sums s LEFT JOIN sums t
  ON t.account_id = s.account_id AND t.channel_type = s.channel_type AND t.month_category = 'this_month'
