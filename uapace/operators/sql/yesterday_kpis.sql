-- The as-of day's headline numbers per account.
SELECT d.account_id, d.as_of, d.spend_all, d.num_dev_all, d.price_all,
       c.spending_pct AS spend_all_pct, c.num_dev_pct AS num_dev_all_pct,
       d.price_ad, d.price_or, d.num_dev_or, d.num_dev_bu, d.num_dev_core, d.num_dev_or_core,
       d.num_dev_core - d.num_dev_or_core AS num_dev_ad_core
FROM as_of_day d LEFT JOIN day_over_day_base c ON c.account_id = d.account_id AND c.dates = d.as_of
