-- Valid export rows with the typed calendar day, repeats kept.
SELECT * FROM valid_export
