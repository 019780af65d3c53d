-- Accidents in each of the twelve months.
SELECT n::INT AS month, count(accident_id) AS accidents
FROM range(1, 13) months(n) LEFT JOIN ${whole_year_accidents} a ON a.month = n
GROUP BY n
ORDER BY n
