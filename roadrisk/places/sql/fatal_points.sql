-- Located fatal accidents with their captions.
SELECT accident_id, lon, lat, concat_ws(' ', date::VARCHAR, location) AS caption
FROM ${whole_year_accidents}
WHERE is_fatal = 1 AND NOT isnan(lon) AND NOT isnan(lat)
