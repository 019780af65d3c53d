-- Each accident with finite coordinates, in millionths of a degree.
SELECT accident_id, round(lon * 1e6) AS x, round(lat * 1e6) AS y
FROM ${accidents_table}
WHERE isfinite(lon) AND isfinite(lat)
