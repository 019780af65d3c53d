-- Each fatal accident against all earlier days at its location.
WITH dated AS (SELECT * FROM ${accidents_table} WHERE date IS NOT NULL AND location != ''),
days AS (SELECT location, date, count(*) AS accidents, sum(is_fatal) AS fatal FROM dated GROUP BY ALL)
SELECT f.accident_id, f.date, f.location,
       coalesce(sum(accidents) FILTER (f.date - d.date <= 365), 0)::BIGINT AS prior_accidents,
       coalesce(sum(fatal) FILTER (f.date - d.date <= 365), 0)::BIGINT AS prior_fatal,
       min(f.date - d.date)::INT AS days_since_previous
FROM dated f LEFT JOIN days d ON d.location = f.location AND d.date < f.date
WHERE f.is_fatal = 1
GROUP BY f.accident_id, f.date, f.location
