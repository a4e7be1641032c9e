-- Change of paid ROI against the same days of last month, by channel and region.
WITH periods AS (
  SELECT f.*, dates >= date_trunc('month', as_of) AS this
  FROM facts f JOIN as_of_dates a USING (account_id)
  WHERE channel_type = '广告' AND (dates BETWEEN date_trunc('month', as_of)::DATE AND as_of
     OR (date_trunc('month', dates) = date_trunc('month', as_of) - INTERVAL 1 MONTH AND day(dates) <= day(as_of)))),
sums AS (
  SELECT account_id, channel_name, region,
         coalesce(sum(spending) FILTER (WHERE NOT this), 0)::DECIMAL(28,2) AS last_spending,
         coalesce(sum(price) FILTER (WHERE NOT this), 0)::DECIMAL(28,2) AS last_price,
         coalesce(sum(spending) FILTER (WHERE this), 0)::DECIMAL(28,2) AS this_spending,
         coalesce(sum(price) FILTER (WHERE this), 0)::DECIMAL(28,2) AS this_price
  FROM periods GROUP BY ALL),
parts AS (
  SELECT *, last_spending::DOUBLE AS s0, last_price::DOUBLE AS p0, this_spending::DOUBLE AS s1, this_price::DOUBLE AS p1,
         nullif(sum(last_spending) OVER w, 0)::DOUBLE AS t0, (sum(last_price) OVER w)::DOUBLE AS q0,
         nullif(sum(this_spending) OVER w, 0)::DOUBLE AS t1
  FROM sums WINDOW w AS (PARTITION BY account_id)),
effects AS (
  SELECT *, p1 / t1 - p0 / t0 - q0 / t0 * (s1 / t1 - s0 / t0) AS total,
         CASE WHEN s1 = 0 OR s0 = 0 THEN 0 ELSE s1 / t1 * (p1 / s1 - p0 / s0) END AS own
  FROM parts)
SELECT account_id, channel_name, region, last_spending, last_price, this_spending, this_price,
       round(total - own, 12) AS mix_effect, CASE WHEN total IS NOT NULL THEN round(own, 12) END AS roi_effect, round(total, 12) AS total_effect
FROM effects
