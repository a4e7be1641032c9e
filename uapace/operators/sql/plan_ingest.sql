-- Channel plan rows.
SELECT * FROM plan_channels
