-- Gross revenue of this month and last month against the plan's revenue target.
SELECT r.account_id, r.month_category,
       CASE WHEN r.month_category = 'this_month' THEN date_trunc('month', a.as_of)::DATE
            ELSE (date_trunc('month', a.as_of) - INTERVAL 1 MONTH)::DATE END AS plan_month,
       r.now_days, r.month_price, t.amount_target,
       CASE WHEN t.amount_target <> 0 THEN r.month_price::DOUBLE / t.amount_target::DOUBLE END AS month_amount_complete
FROM (SELECT account_id, channel_type AS month_category, try_cast(dates AS INTEGER) AS now_days,
             num_rech_dev, price AS month_price
      FROM current_export WHERE category = 'month_amount'
        AND channel_type IN ('this_month', 'last_month')) r
JOIN as_of_dates a USING (account_id)
LEFT JOIN (SELECT account_id, plan_month, amount_target FROM sentinels WHERE n_sentinels = 1) t
  ON t.account_id = r.account_id
 AND t.plan_month = CASE WHEN r.month_category = 'this_month' THEN date_trunc('month', a.as_of)::DATE
                         ELSE (date_trunc('month', a.as_of) - INTERVAL 1 MONTH)::DATE END
