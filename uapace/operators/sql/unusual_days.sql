-- Days far from a channel's median of the 14 days before.
WITH channels AS (
  SELECT account_id, channel_name, dates, coalesce(sum(spending), 0)::DECIMAL(28,2) AS spending,
         coalesce(sum(num_dev), 0)::DECIMAL(28,2) AS num_dev, coalesce(sum(price), 0)::DECIMAL(28,2) AS price
  FROM facts WHERE channel_name IS NOT NULL GROUP BY ALL),
days AS (
  SELECT account_id, channel_name, unnest(generate_series(first_day, as_of, INTERVAL 1 DAY))::DATE AS dates
  FROM (SELECT account_id, channel_name, min(dates) AS first_day FROM channels GROUP BY ALL) JOIN as_of_dates USING (account_id)),
valued AS (
  SELECT d.account_id, d.channel_name, d.dates, m.measure, c.dates IS NULL AS missing,
         coalesce(CASE m.measure WHEN 'spending' THEN c.spending WHEN 'num_dev' THEN c.num_dev ELSE c.price END, 0)::DECIMAL(28,2) AS value
  FROM days d CROSS JOIN (VALUES ('spending'), ('num_dev'), ('price')) m(measure)
  LEFT JOIN channels c ON d.account_id = c.account_id AND d.channel_name = c.channel_name AND d.dates = c.dates),
earlier AS (
  SELECT *, list_sort(list(value) OVER (PARTITION BY account_id, channel_name, measure ORDER BY dates ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)) AS b
  FROM valued),
usuals AS (SELECT *, ((b[7] + b[8]) * 0.5)::DECIMAL(29,3) AS usual FROM earlier WHERE len(b) = 14),
spreads AS (SELECT *, list_sort([abs(x - usual) FOR x IN b]) AS s FROM usuals)
SELECT account_id, channel_name, dates, measure, value, usual, ((s[7] + s[8]) * 0.5)::DECIMAL(30,4) AS spread, missing
FROM spreads
WHERE usual > 0 AND 2 * abs(value - usual) > usual AND abs(value - usual) > 5 * ((s[7] + s[8]) * 0.5)
