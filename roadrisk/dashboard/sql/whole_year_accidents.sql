-- The accidents that pass the default filter.
SELECT * FROM ${accidents_table} WHERE month BETWEEN 1 AND 12
