-- Accidents whose whole list of raw records equals that of an earlier one.
WITH accidents AS (
    SELECT accident_id, list(fields ORDER BY row_pos) AS content
    FROM (SELECT row_pos, struct_pack(*COLUMNS(* EXCLUDE (row_pos))) AS fields FROM party_rows)
    JOIN ${assign_accident_id} USING (row_pos)
    WHERE accident_id > 0
    GROUP BY accident_id
)
SELECT accident_id, min(accident_id) OVER copies AS original_id, count(*) OVER copies AS filings,
       len(content) AS party_count
FROM accidents
WINDOW copies AS (PARTITION BY content)
QUALIFY accident_id > original_id
