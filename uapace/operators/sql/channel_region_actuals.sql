-- Month-to-date actuals per channel and region.
SELECT * FROM channel_region_actuals_base
