-- Both code lists, vehicles with their categories.
SELECT 'cause_codes' AS dimension, code::VARCHAR AS code, label, NULL AS category FROM cause_labels
UNION ALL
SELECT 'vehicle_codes', code, label,
       CASE WHEN length(code) >= 2 THEN
           CASE left(code, 2)
               WHEN 'A0' THEN '大客車' WHEN 'A1' THEN '大貨車' WHEN 'A2' THEN '聯結車' WHEN 'A3' THEN '聯結車'
               WHEN 'A4' THEN '曳引車' WHEN 'B0' THEN '小客車' WHEN 'B1' THEN '小貨車' WHEN 'C0' THEN '機車'
               WHEN 'D0' THEN '軍車' WHEN 'E0' THEN '特種車' WHEN 'F0' THEN '慢車' WHEN 'H0' THEN '人（行人/乘客）'
               ELSE '其他車'
           END
       END
FROM vehicle_labels
