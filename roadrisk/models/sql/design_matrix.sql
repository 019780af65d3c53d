-- The complete cases with their predictors.
SELECT accident_id, is_fatal, 1 AS intercept, is_rain, is_weekend,
       age / 10 AS age_tens, (gender_code = 1)::INT AS is_male, speed_limit / 10 AS speed_tens,
       (time_period LIKE '上午%')::INT AS period_morning,
       (time_period LIKE '夜晚%')::INT AS period_night,
       (time_period LIKE '清晨%')::INT AS period_predawn,
       (vehicle_group = '其他')::INT AS group_other,
       (vehicle_group = '大型車')::INT AS group_heavy,
       (vehicle_group = '小貨車')::INT AS group_light_truck,
       (vehicle_group = '慢車')::INT AS group_slow,
       (vehicle_group = '機車')::INT AS group_motorcycle
FROM ${model_frame}
WHERE gender_code IN (1, 2) AND age IS NOT NULL AND speed_limit IS NOT NULL AND vehicle_group IS NOT NULL
