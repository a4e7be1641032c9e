-- Newest version of every row key, exact repeats counted once.
SELECT * FROM current_export
