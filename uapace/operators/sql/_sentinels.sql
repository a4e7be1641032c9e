-- Distinct gross revenue sentinel values per account-month (NULL counts as a value).
SELECT account_id, plan_month,
       count(DISTINCT month_price) FILTER (WHERE channel_name = '月流水')
         + max(CASE WHEN channel_name = '月流水' AND month_price IS NULL THEN 1 ELSE 0 END) AS n_sentinels,
       max(month_price) FILTER (WHERE channel_name = '月流水') AS amount_target
FROM month_plan GROUP BY account_id, plan_month
