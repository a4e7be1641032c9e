-- Month-to-date ROI per account.
SELECT account_id,
       CASE WHEN cumulate_spend <> 0 THEN cumulate_all_price::DOUBLE / cumulate_spend::DOUBLE END AS cumulate_all_ROI,
       CASE WHEN cumulate_spend <> 0 THEN cumulate_ad_price::DOUBLE / cumulate_spend::DOUBLE END AS cumulate_ad_ROI
FROM mtd_totals_base
