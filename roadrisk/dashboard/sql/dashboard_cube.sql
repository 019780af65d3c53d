-- Totals for every subset of the five filter columns.
SELECT grouping(month, district, time_period, severity, vehicle_category)::INT AS rolled_up,
       month, district, time_period, severity, vehicle_category, count(*) AS accidents,
       (coalesce(sum(deaths_24h), 0) + coalesce(sum(deaths_2_30d), 0))::BIGINT AS deaths,
       coalesce(sum(injuries), 0)::BIGINT AS injuries
FROM ${labelled_accidents}
WHERE month BETWEEN 1 AND 12
GROUP BY CUBE (month, district, time_period, severity, vehicle_category)
HAVING count(*) > 0
