-- The accidents before and after the revisions, paired by their opening position and compared record by record.
WITH sides AS (
    SELECT 'old' AS side, party_rows AS record FROM party_rows
    UNION ALL
    SELECT 'new', merged FROM (SELECT * EXCLUDE (revision_id) FROM ${upsert_revisions}) merged
),
numbered AS (
    SELECT *, count(*) FILTER (record.party_seq = 1) OVER (PARTITION BY side ORDER BY record.row_pos) AS id FROM sides
),
accidents AS (
    SELECT side, id, min(record.row_pos) AS row_pos, list(record ORDER BY record.row_pos) AS records
    FROM numbered WHERE id > 0 GROUP BY side, id
)
SELECT row_pos, o.id AS old_id, n.id AS new_id, len(o.records) AS old_parties, len(n.records) AS new_parties,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
            WHEN o.records IS NOT DISTINCT FROM n.records THEN 'same' ELSE 'revised'
       END AS change_kind
FROM (FROM accidents WHERE side = 'old') o FULL JOIN (FROM accidents WHERE side = 'new') n USING (row_pos)
