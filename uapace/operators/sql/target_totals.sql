-- Monthly plan totals of the as-of month.
SELECT * FROM target_totals_base
