-- Every export row with the first validation rule it breaks (NULL when valid).
SELECT e.*,
  CASE
    WHEN e.category IS NULL OR e.category NOT IN ('daily', 'weekly', 'month_amount', 'now_month',
         'this_month', 'last_month', 'last_year_month', 'price', 'spending') THEN 'bad_category'
    WHEN NOT EXISTS (SELECT 1 FROM ua_accounts a WHERE a.account_id = e.account_id) THEN 'unknown_account'
    WHEN NOT (CASE
        WHEN e.dates IS NULL THEN false
        WHEN e.category IN ('daily', 'this_month', 'last_month', 'last_year_month', 'price', 'spending')
          THEN regexp_full_match(e.dates, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND try_strptime(e.dates, '%Y-%m-%d') IS NOT NULL
        WHEN e.category = 'month_amount'
          THEN regexp_full_match(e.dates, '[0-9]+')
               AND coalesce(try_cast(e.dates AS INTEGER) BETWEEN 1 AND 31, false)
        WHEN e.category = 'weekly'
          THEN regexp_full_match(e.dates, '[0-9]{4}-[0-9]{2}-[0-9]{2}~[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND try_strptime(split_part(e.dates, '~', 1), '%Y-%m-%d') IS NOT NULL
               AND try_strptime(split_part(e.dates, '~', 2), '%Y-%m-%d') IS NOT NULL
        WHEN e.category = 'now_month' THEN e.dates IN ('this_month', 'last_month', 'last_year_month')
        ELSE false END) THEN 'bad_dates'
    WHEN coalesce(e.spending < 0, false) OR coalesce(e.num_dev < 0, false)
         OR coalesce(e.num_rech_dev < 0, false) OR coalesce(e.price < 0, false) THEN 'negative_measure'
  END AS reason
FROM ua_export e
