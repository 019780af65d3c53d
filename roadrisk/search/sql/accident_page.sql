-- The second hundred of one district's accidents in time order.
SELECT *,
       row_number() OVER (ORDER BY date NULLS FIRST, hour NULLS FIRST, minute NULLS FIRST, accident_id) AS match_no,
       count(*) OVER () AS total
FROM ${searchable_accidents}
WHERE district = '03雲汀區'
QUALIFY match_no BETWEEN 101 AND 200
ORDER BY match_no
