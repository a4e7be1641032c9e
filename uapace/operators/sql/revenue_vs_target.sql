-- Gross revenue against target for this month and last month.
SELECT * FROM revenue_vs_target_base
