-- Outcomes per known level of each tested factor.
SELECT factor, level, count(*) FILTER (is_fatal = 0) AS non_fatal, count(*) FILTER (is_fatal = 1) AS fatal
FROM (
    UNPIVOT (SELECT is_fatal, is_rain::VARCHAR AS is_rain, time_period, vehicle_group FROM ${model_frame})
    ON is_rain, time_period, vehicle_group INTO NAME factor VALUE level
)
GROUP BY factor, level
