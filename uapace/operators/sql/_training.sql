-- Daily spend, paid revenue and organic revenue of forecast-mode accounts up to as_of.
SELECT c.account_id,
       CASE WHEN c.category = 'spending' THEN 'spend'
            WHEN c.channel_type = '广告' THEN 'ad_price' ELSE 'or_price' END AS series,
       c.day AS dates,
       sum(CASE WHEN c.category = 'spending' THEN c.spending ELSE c.price END)::DOUBLE AS value
FROM current_export c JOIN as_of_dates a ON c.account_id = a.account_id
WHERE (c.category = 'spending' OR (c.category = 'price' AND c.channel_type IN ('广告', '自然')))
  AND c.day <= a.as_of
  AND c.account_id IN (SELECT account_id FROM current_export WHERE category = 'price')
GROUP BY ALL
