-- Every accident's weight spread over the 25 fine cells around it.
WITH kernel(shift, weight) AS (VALUES (-2, 1), (-1, 4), (0, 6), (1, 4), (2, 1))
SELECT floor(x / 1000)::BIGINT + kx.shift AS cell_x, floor(y / 1000)::BIGINT + ky.shift AS cell_y,
       count(*) FILTER (kx.shift = 0 AND ky.shift = 0) AS accidents,
       sum(kx.weight * ky.weight / 256) AS density
FROM ${microdegree_points} SEMI JOIN ${whole_year_accidents} USING (accident_id), kernel kx, kernel ky
GROUP BY cell_x, cell_y
