-- Every record with outliers nulled and the derived columns added.
SELECT p.* REPLACE (if(age >= 0, age, NULL) AS age, if(speed_limit <= 110, speed_limit, NULL) AS speed_limit),
       k.accident_id,
       try(roc_year + 1911) AS year,
       CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS date,
       (isodow(date) - 1)::INT AS weekday,
       CASE WHEN hour BETWEEN 0 AND 5 THEN '清晨 (00:00-05:59)'
            WHEN hour BETWEEN 6 AND 11 THEN '上午 (06:00-11:59)'
            WHEN hour BETWEEN 12 AND 17 THEN '下午 (12:00-17:59)'
            ELSE '夜晚 (18:00-23:59)'
       END AS time_period,
       CASE WHEN length(vehicle_code) >= 2 THEN
           CASE left(vehicle_code, 2)
               WHEN 'A0' THEN '大客車' WHEN 'A1' THEN '大貨車' WHEN 'A2' THEN '聯結車' WHEN 'A3' THEN '聯結車'
               WHEN 'A4' THEN '曳引車' WHEN 'B0' THEN '小客車' WHEN 'B1' THEN '小貨車' WHEN 'C0' THEN '機車'
               WHEN 'D0' THEN '軍車' WHEN 'E0' THEN '特種車' WHEN 'F0' THEN '慢車' WHEN 'H0' THEN '人（行人/乘客）'
               ELSE '其他車'
           END
       END AS vehicle_category,
       (weather_code IS NOT DISTINCT FROM 6)::INT AS is_rain
FROM party_rows p JOIN ${assign_accident_id} k USING (row_pos)
