-- The accidents of a full rebuild from the register followed by the feed.
WITH records AS (
    SELECT 1 AS turn, 'party_rows' AS source_table, row_pos AS source_pos, party_seq, date, district
    FROM ${clean_parties}
    UNION ALL
    SELECT 2, 'party_feed', feed_pos, party_seq, date, district FROM ${feed_records}
),
keyed AS (SELECT *, count(*) FILTER (party_seq = 1) OVER (ORDER BY turn, source_pos) AS accident_id FROM records)
SELECT accident_id, source_table, source_pos, date, district, count(*) OVER (PARTITION BY accident_id) AS party_count
FROM keyed
QUALIFY party_seq = 1
