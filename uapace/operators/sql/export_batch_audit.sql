-- Per delivered batch: rows, valid rows, rows per quarantine reason, restating rows, emptiness.
WITH counts AS (
  SELECT export_id, count(*) AS n_rows,
         count(*) FILTER (WHERE reason IS NULL) AS n_valid,
         count(*) FILTER (WHERE reason = 'bad_category') AS n_bad_category,
         count(*) FILTER (WHERE reason = 'unknown_account') AS n_unknown_account,
         count(*) FILTER (WHERE reason = 'bad_dates') AS n_bad_dates,
         count(*) FILTER (WHERE reason = 'negative_measure') AS n_negative_measure
  FROM flagged_export GROUP BY export_id),
first_cut AS (
  SELECT account_id, category, dates, channel_type, channel_name, region, min(exported_at) AS first_at
  FROM valid_export GROUP BY ALL),
restating AS (
  SELECT v.export_id, count(*) AS n_restating
  FROM valid_export v JOIN first_cut f
    ON v.account_id IS NOT DISTINCT FROM f.account_id AND v.category IS NOT DISTINCT FROM f.category
   AND v.dates IS NOT DISTINCT FROM f.dates AND v.channel_type IS NOT DISTINCT FROM f.channel_type
   AND v.channel_name IS NOT DISTINCT FROM f.channel_name AND v.region IS NOT DISTINCT FROM f.region
  WHERE v.exported_at > f.first_at
  GROUP BY v.export_id)
SELECT b.export_id, b.account_id, b.exported_at, b.received_at,
       coalesce(c.n_rows, 0)::BIGINT AS n_rows, coalesce(c.n_valid, 0)::BIGINT AS n_valid,
       coalesce(c.n_bad_category, 0)::BIGINT AS n_bad_category,
       coalesce(c.n_unknown_account, 0)::BIGINT AS n_unknown_account,
       coalesce(c.n_bad_dates, 0)::BIGINT AS n_bad_dates,
       coalesce(c.n_negative_measure, 0)::BIGINT AS n_negative_measure,
       coalesce(r.n_restating, 0)::BIGINT AS n_restating,
       coalesce(c.n_rows, 0) = 0 AS is_empty
FROM export_batches b LEFT JOIN counts c USING (export_id) LEFT JOIN restating r USING (export_id)
