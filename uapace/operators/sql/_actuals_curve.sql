-- Month curve of actuals-mode accounts from their spending rows.
SELECT c.account_id, c.day AS dates,
       sum(c.spending) FILTER (WHERE c.channel_type = '广告')::DOUBLE AS pred_spend,
       sum(c.price) FILTER (WHERE c.channel_type = '广告')::DOUBLE AS ad_pred_price,
       sum(c.price) FILTER (WHERE c.channel_type = '自然')::DOUBLE AS or_pred_price
FROM current_export c JOIN as_of_dates a USING (account_id)
WHERE c.category = 'spending'
  AND c.day BETWEEN date_trunc('month', a.as_of)::DATE AND a.as_of
  AND c.account_id NOT IN (SELECT account_id FROM current_export WHERE category = 'price')
GROUP BY c.account_id, c.day
HAVING count(*) FILTER (WHERE c.channel_type = '广告') > 0
