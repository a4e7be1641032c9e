-- Month-to-date totals per account with the as-of day, as the stream keeps them.
SELECT m.account_id, a.as_of, m.cumulate_all_price, m.cumulate_ad_price, m.cumulate_or_price, m.cumulate_spend
FROM mtd_totals_base m JOIN as_of_dates a USING (account_id)
