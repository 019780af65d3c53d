-- Accidents per cell of 0.01 degrees.
SELECT floor(x / 10000)::BIGINT AS cell_x, floor(y / 10000)::BIGINT AS cell_y, count(*) AS accidents
FROM ${microdegree_points} SEMI JOIN ${whole_year_accidents} USING (accident_id)
GROUP BY ALL
