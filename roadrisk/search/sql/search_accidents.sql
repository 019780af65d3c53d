-- Injury accidents in the hour after midnight.
SELECT * FROM ${searchable_accidents} WHERE severity = 'A2' AND hour = 0
