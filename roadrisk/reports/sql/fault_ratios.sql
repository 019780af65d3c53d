-- The parties of two-party accidents in which exactly one of two known causes is "no cause found".
WITH clear_cases AS (
    SELECT *, cause_code_individual IN (44, 67) AS is_blameless
    FROM ${parties_table}
    WHERE accident_id > 0
    WINDOW accident AS (PARTITION BY accident_id)
    QUALIFY count(*) OVER accident = 2 AND count(DISTINCT is_blameless) OVER accident = 2
)
SELECT CASE WHEN vehicle_category IN ('機車', '小客車', '小貨車', '慢車') THEN vehicle_category
            WHEN vehicle_category IN ('大客車', '大貨車', '聯結車', '曳引車') THEN '大型車'
            WHEN vehicle_category IS NOT NULL THEN '其他'
       END AS vehicle_group,
       CASE WHEN age < 18 THEN '未滿18歲' WHEN age <= 30 THEN '18-30歲' WHEN age <= 45 THEN '31-45歲'
            WHEN age <= 60 THEN '46-60歲' WHEN age > 60 THEN '60歲以上'
       END AS age_band,
       count(*) FILTER (NOT is_blameless) AS at_fault, count(*) FILTER (is_blameless) AS blameless,
       (200 * at_fault + blameless) // nullif(2 * blameless, 0) / 100 AS fault_ratio
FROM clear_cases
GROUP BY vehicle_group, age_band
