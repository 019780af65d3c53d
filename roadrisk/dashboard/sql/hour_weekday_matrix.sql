-- Accidents by hour and weekday.
SELECT n::INT AS hour,
       count(*) FILTER (weekday = 0) AS monday,
       count(*) FILTER (weekday = 1) AS tuesday,
       count(*) FILTER (weekday = 2) AS wednesday,
       count(*) FILTER (weekday = 3) AS thursday,
       count(*) FILTER (weekday = 4) AS friday,
       count(*) FILTER (weekday = 5) AS saturday,
       count(*) FILTER (weekday = 6) AS sunday
FROM range(24) hours(n) LEFT JOIN ${whole_year_accidents} a ON a.hour = n
GROUP BY n
ORDER BY n
