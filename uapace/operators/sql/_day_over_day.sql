-- Change of total spend and volume against the previous day present.
SELECT account_id, dates, spending, num_dev,
       CASE WHEN lag(spending) OVER w <> 0 THEN spending::DOUBLE / (lag(spending) OVER w)::DOUBLE - 1 END AS spending_pct,
       CASE WHEN lag(num_dev) OVER w <> 0 THEN num_dev::DOUBLE / (lag(num_dev) OVER w)::DOUBLE - 1 END AS num_dev_pct
FROM daily_totals_base
WINDOW w AS (PARTITION BY account_id ORDER BY dates)
