-- The register followed by the feed, counted by the columns that the stored accidents are arranged by.
WITH records AS (
    SELECT 0 AS turn, * FROM party_rows
    UNION ALL
    SELECT DISTINCT 1, * EXCLUDE (delivery_id, sent_at) FROM party_feed
),
numbered AS (SELECT *, count(*) FILTER (party_seq = 1) OVER (ORDER BY turn, row_pos) AS accident_id FROM records),
sized AS (SELECT *, count(*) OVER (PARTITION BY accident_id) AS party_count FROM numbered)
SELECT try(roc_year + 1911) AS year, month, district,
       CASE WHEN severity_code IN (1, 2) THEN 'A' || severity_code END AS severity,
       count(*) AS accidents, sum(party_count)::BIGINT AS parties,
       min(accident_id) AS first_accident_id, max(accident_id) AS last_accident_id
FROM sized
WHERE party_seq = 1
GROUP BY ALL
