-- Month-to-date revenue (all, paid, organic) and paid spend per account.
SELECT f.account_id,
       coalesce(sum(price), 0)::DECIMAL(28,2) AS cumulate_all_price,
       coalesce(sum(price) FILTER (WHERE channel_type = '广告'), 0)::DECIMAL(28,2) AS cumulate_ad_price,
       coalesce(sum(price) FILTER (WHERE channel_type = '自然'), 0)::DECIMAL(28,2) AS cumulate_or_price,
       coalesce(sum(spending) FILTER (WHERE channel_type = '广告'), 0)::DECIMAL(28,2) AS cumulate_spend
FROM facts f JOIN as_of_dates a ON f.account_id = a.account_id
WHERE f.dates BETWEEN date_trunc('month', a.as_of)::DATE AND a.as_of
GROUP BY f.account_id
