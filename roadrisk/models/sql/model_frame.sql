-- Each accident with its first party's traits.
SELECT accident_id, is_fatal, is_rain, time_period, weekday, speed_limit, age, gender_code, vehicle_category,
       CASE WHEN vehicle_category IN ('機車', '小客車', '小貨車', '慢車') THEN vehicle_category
            WHEN vehicle_category IN ('大客車', '大貨車', '聯結車', '曳引車') THEN '大型車'
            WHEN vehicle_category IS NOT NULL THEN '其他'
       END AS vehicle_group,
       coalesce(weekday >= 5, false)::INT AS is_weekend
FROM ${accidents_table} JOIN ${parties_table} USING (accident_id)
WHERE party_seq = 1
