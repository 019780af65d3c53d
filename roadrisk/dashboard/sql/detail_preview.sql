-- The first 1,000 accidents with a valid month.
SELECT accident_id, date, hour, district, location, severity, deaths_24h, deaths_2_30d, injuries,
       cause_label, vehicle_label
FROM ${labelled_accidents} SEMI JOIN ${whole_year_accidents} USING (accident_id)
ORDER BY accident_id
LIMIT 1000
