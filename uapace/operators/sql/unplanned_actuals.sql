-- Month-to-date actuals of pairs missing from the month's plan.
SELECT c.* FROM channel_region_actuals_base c
WHERE NOT EXISTS (SELECT 1 FROM this_month_plan p WHERE p.account_id = c.account_id
                  AND p.channel_name = c.channel_name AND p.region = c.region)
