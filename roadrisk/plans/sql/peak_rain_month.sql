-- The earliest month with the most rainy accidents.
SELECT * FROM ${rain_report} ORDER BY rain_accidents DESC, month NULLS FIRST LIMIT 1
