-- Pacing of actuals-mode accounts from their actual month curve.
WITH curve AS (
  SELECT account_id, dates,
         CASE WHEN pred_spend IS NOT NULL THEN sum(pred_spend) OVER w END AS cum_spend,
         CASE WHEN ad_pred_price + or_pred_price IS NOT NULL THEN sum(ad_pred_price + or_pred_price) OVER w END AS cum_price
  FROM actuals_curve_base
  WINDOW w AS (PARTITION BY account_id ORDER BY dates ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ends AS (
  SELECT a.account_id, a.as_of,
         max(cum_spend) FILTER (WHERE c.dates = a.as_of) AS s_now,
         max(cum_spend) FILTER (WHERE c.dates = last_day(a.as_of)) AS s_end,
         max(cum_price) FILTER (WHERE c.dates = a.as_of) AS p_now,
         max(cum_price) FILTER (WHERE c.dates = last_day(a.as_of)) AS p_end
  FROM as_of_dates a
  JOIN (SELECT account_id FROM current_export GROUP BY account_id
        HAVING NOT bool_or(category = 'price')) m USING (account_id)
  LEFT JOIN curve c USING (account_id)
  GROUP BY a.account_id, a.as_of),
r AS (
  SELECT account_id, as_of,
         CASE WHEN s_end <> 0 THEN s_now / s_end END AS plan_spend_complete,
         CASE WHEN p_end <> 0 THEN p_now / p_end END AS plan_price_complete
  FROM ends)
SELECT account_id, as_of, plan_spend_complete, plan_price_complete,
       CASE WHEN plan_spend_complete <> 0 THEN plan_price_complete / plan_spend_complete END AS plan_ROI_complete
FROM r
