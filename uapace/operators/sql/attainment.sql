-- Six actual-over-target ratios per account.
WITH roi AS (
  SELECT *, CASE WHEN cumulate_spend <> 0 THEN cumulate_all_price::DOUBLE / cumulate_spend::DOUBLE END AS all_roi,
            CASE WHEN cumulate_spend <> 0 THEN cumulate_ad_price::DOUBLE / cumulate_spend::DOUBLE END AS ad_roi
  FROM mtd_totals_base)
SELECT a.account_id, a.as_of,
  CASE WHEN t.month_spend_target <> 0 THEN r.cumulate_spend::DOUBLE / t.month_spend_target::DOUBLE END AS spend_complete,
  CASE WHEN t.month_price_target <> 0 THEN r.cumulate_all_price::DOUBLE / t.month_price_target::DOUBLE END AS price_complete,
  CASE WHEN t.month_ROI_target <> 0 THEN r.all_roi / t.month_ROI_target END AS ROI_complete,
  CASE WHEN t.ad_price_target <> 0 THEN r.cumulate_ad_price::DOUBLE / t.ad_price_target::DOUBLE END AS ad_price_complete,
  CASE WHEN t.or_price_target <> 0 THEN r.cumulate_or_price::DOUBLE / t.or_price_target::DOUBLE END AS or_price_complete,
  CASE WHEN t.ad_ROI_target <> 0 THEN r.ad_roi / t.ad_ROI_target END AS ad_ROI_complete
FROM as_of_dates a LEFT JOIN roi r USING (account_id) LEFT JOIN target_totals_base t USING (account_id)
