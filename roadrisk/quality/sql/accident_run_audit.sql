-- Runs whose records are misnumbered or differ from the first one.
WITH placed AS (
    SELECT accident_id, row_pos, party_seq, row_number() OVER run AS place,
           struct_pack(roc_year, month, day, hour, minute, district, location) AS scene,
           first_value(scene) OVER run AS first_scene
    FROM ${clean_parties}
    WINDOW run AS (PARTITION BY accident_id ORDER BY row_pos)
)
SELECT accident_id, min(row_pos) AS first_row_pos, count(*) AS party_count, accident_id = 0 AS is_orphan,
       bool_or(party_seq IS DISTINCT FROM place) AS broken_sequence,
       count(*) FILTER (scene IS DISTINCT FROM first_scene) AS differing_rows
FROM placed
GROUP BY accident_id
HAVING is_orphan OR broken_sequence OR differing_rows > 0
