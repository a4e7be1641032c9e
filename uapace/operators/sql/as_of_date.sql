-- As-of day per account.
SELECT * FROM as_of_dates
