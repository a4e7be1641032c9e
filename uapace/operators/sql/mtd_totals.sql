-- Month-to-date totals per account.
SELECT * FROM mtd_totals_base
