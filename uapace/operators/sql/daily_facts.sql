-- Typed daily facts.
SELECT * FROM facts
