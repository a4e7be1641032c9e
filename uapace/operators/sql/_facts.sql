-- Typed daily facts of the current export.
SELECT account_id, day AS dates, channel_type, channel_name, region,
       spending, num_dev, num_rech_dev, price
FROM current_export WHERE category = 'daily'
