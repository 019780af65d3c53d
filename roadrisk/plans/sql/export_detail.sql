-- The focus area's accidents as a CSV file gives them back, with empty text as null.
SELECT date, hour, nullif(district, '') AS district, nullif(location, '') AS location, severity,
       deaths_24h, deaths_2_30d, injuries,
       nullif(cause_label, '') AS cause_label, nullif(vehicle_label, '') AS vehicle_label, weather_code
FROM ${labelled_accidents} SEMI JOIN ${filter_accidents} USING (accident_id)
