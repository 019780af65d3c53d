-- Accidents with the labels of their cause and first vehicle.
SELECT accident_id, month, hour, date, weekday_name, time_period, district, location, severity,
       deaths_24h, deaths_2_30d, injuries, weather_code, is_fatal, lon, lat, cause_code,
       category AS vehicle_category, listed.label AS vehicle_label,
       (SELECT c.label FROM cause_labels c WHERE c.code = cause_code) AS cause_label
FROM ${accidents_table}
LEFT JOIN ${code_dimensions} listed ON dimension = 'vehicle_codes' AND listed.code = first_vehicle_code
