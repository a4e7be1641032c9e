-- Gross monthly revenue target of account-months with exactly one sentinel value.
SELECT account_id, plan_month, amount_target FROM sentinels WHERE n_sentinels = 1
