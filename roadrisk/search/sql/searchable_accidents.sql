-- The columns that a search returns.
SELECT accident_id, date, hour, minute, district, location, severity, deaths_24h, deaths_2_30d,
       injuries, weather_code, cause_code, first_vehicle_code, lon, lat
FROM ${accidents_table}
