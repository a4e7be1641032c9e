-- Account-months whose sentinel is missing or conflicting.
SELECT account_id, plan_month, n_sentinels::BIGINT AS n_sentinels,
       CASE WHEN n_sentinels = 0 THEN 'missing' ELSE 'conflicting' END AS problem
FROM sentinels WHERE n_sentinels <> 1
