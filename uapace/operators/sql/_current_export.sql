-- Newest version of every row key (NULL equal to NULL), exact repeats counted once.
SELECT DISTINCT v.*
FROM valid_export v
JOIN (SELECT account_id, category, dates, channel_type, channel_name, region,
             max(exported_at) AS latest
      FROM valid_export GROUP BY ALL) l
  ON v.account_id IS NOT DISTINCT FROM l.account_id
 AND v.category IS NOT DISTINCT FROM l.category
 AND v.dates IS NOT DISTINCT FROM l.dates
 AND v.channel_type IS NOT DISTINCT FROM l.channel_type
 AND v.channel_name IS NOT DISTINCT FROM l.channel_name
 AND v.region IS NOT DISTINCT FROM l.region
 AND v.exported_at = l.latest
