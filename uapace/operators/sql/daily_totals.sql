-- Daily totals per account with the as_of flag.
SELECT d.*, coalesce(d.dates = a.as_of, false) AS is_as_of
FROM daily_totals_base d LEFT JOIN as_of_dates a USING (account_id)
