-- As-of-day core-region volume split organic and paid.
SELECT account_id, as_of, num_dev_core, num_dev_or_core, num_dev_core - num_dev_or_core AS num_dev_ad_core
FROM as_of_day
