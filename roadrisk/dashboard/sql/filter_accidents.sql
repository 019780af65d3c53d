-- The accidents that pass the focus-area filter.
SELECT accident_id, month, district, time_period, severity, vehicle_category
FROM ${labelled_accidents}
WHERE month BETWEEN 3 AND 10
  AND district IN ('01青岫區', '03雲汀區', '05鷺嶼區', '07楓浦區')
  AND (hour IS NULL OR hour NOT BETWEEN 12 AND 17)
  AND severity IS NOT NULL
  AND vehicle_category IN ('小客車', '機車')
