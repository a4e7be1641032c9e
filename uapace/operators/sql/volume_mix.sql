-- Organic, partner and core shares of the as-of day's volume.
SELECT account_id, num_dev_all, num_dev_or, num_dev_bu, num_dev_core,
       CASE WHEN num_dev_all <> 0 THEN num_dev_or / num_dev_all END AS or_share,
       CASE WHEN num_dev_all <> 0 THEN num_dev_bu / num_dev_all END AS bu_share,
       CASE WHEN num_dev_all <> 0 THEN num_dev_core / num_dev_all END AS core_share
FROM as_of_day
