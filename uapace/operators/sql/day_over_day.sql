-- Day-over-day change of total spend and volume.
SELECT * FROM day_over_day_base
