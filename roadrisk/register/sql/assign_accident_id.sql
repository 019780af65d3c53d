-- The accident key is the number of first parties so far.
SELECT row_pos, party_seq, count(*) FILTER (party_seq = 1) OVER (ORDER BY row_pos) AS accident_id
FROM party_rows
