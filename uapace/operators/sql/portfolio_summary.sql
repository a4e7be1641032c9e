-- Month to date over accounts, by product and over all products of a currency.
WITH rows AS (
  SELECT date_trunc('month', as_of)::DATE AS month, currency, product_name, as_of, m.*, t.*, t.account_id IS NOT NULL AS planned
  FROM as_of_dates a JOIN ua_accounts c ON a.account_id = c.account_id
  LEFT JOIN mtd_totals_base m ON a.account_id = m.account_id LEFT JOIN target_totals_base t ON a.account_id = t.account_id)
SELECT month, currency, product_name, grouping(product_name) = 1 AS is_total, count(*) AS n_accounts, min(as_of) AS oldest_as_of,
       coalesce(sum(cumulate_spend), 0)::DECIMAL(38,2) AS spend, coalesce(sum(cumulate_all_price), 0)::DECIMAL(38,2) AS price,
       sum(cumulate_all_price)::DOUBLE / nullif(sum(cumulate_spend), 0)::DOUBLE AS "ROI", count(*) FILTER (WHERE planned) AS n_planned,
       sum(month_spend_target)::DECIMAL(38,2) AS month_spend_target, sum(month_price_target)::DECIMAL(38,2) AS month_price_target,
       coalesce(sum(cumulate_spend) FILTER (WHERE planned), 0)::DOUBLE / nullif(sum(month_spend_target), 0)::DOUBLE AS spend_complete,
       coalesce(sum(cumulate_all_price) FILTER (WHERE planned), 0)::DOUBLE / nullif(sum(month_price_target), 0)::DOUBLE AS price_complete
FROM rows GROUP BY GROUPING SETS ((month, currency, product_name), (month, currency))
