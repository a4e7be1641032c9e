-- Month curve from actuals only.
SELECT * FROM actuals_curve_base
