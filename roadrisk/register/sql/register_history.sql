-- Each record's versions in time order, each valid until the next.
WITH versions AS (
    SELECT * FROM (SELECT * FROM party_rows UNION ALL BY NAME SELECT * FROM party_revisions)
    QUALIFY row_number() OVER (PARTITION BY row_pos, revised_at ORDER BY revision_id DESC) = 1
)
SELECT row_pos, revision_id, revised_at AS valid_from,
       lead(revised_at) OVER (PARTITION BY row_pos ORDER BY revised_at NULLS FIRST) AS valid_to,
       * EXCLUDE (row_pos, revision_id, revised_at, is_deleted)
FROM versions
QUALIFY is_deleted IS NOT TRUE
