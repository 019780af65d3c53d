-- Accidents per period of the day.
SELECT time_period, count(*) AS accidents, (20000 * accidents + whole) // (2 * whole) / 100 AS share_pct
FROM (SELECT time_period, count(*) OVER () AS whole FROM ${accidents_table})
GROUP BY time_period, whole
ORDER BY accidents DESC, time_period
