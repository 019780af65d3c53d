-- The latest version of every record that has not been withdrawn.
WITH latest AS (
    SELECT * FROM (SELECT * FROM party_rows UNION ALL BY NAME SELECT * FROM party_revisions)
    QUALIFY row_number() OVER (PARTITION BY row_pos ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
)
SELECT * EXCLUDE (revised_at, is_deleted) FROM latest WHERE is_deleted IS NOT TRUE
