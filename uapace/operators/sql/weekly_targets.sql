-- Targets of the five edition weeks.
SELECT * FROM weekly_targets_base
