-- Accidents in each of the 24 hours.
SELECT n::INT AS hour, count(accident_id) AS accidents
FROM range(24) hours(n) LEFT JOIN ${whole_year_accidents} a ON a.hour = n
GROUP BY n
ORDER BY n
