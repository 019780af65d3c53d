-- Accidents with both coordinates.
SELECT accident_id, lon, lat FROM ${whole_year_accidents} WHERE NOT isnan(lon) AND NOT isnan(lat)
