-- The current export, as the stream keeps it.
SELECT * FROM current_export
