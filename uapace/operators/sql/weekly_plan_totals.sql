-- Seven-day targets of each monthly plan.
SELECT * FROM weekly_plan_totals_base
