-- The fifteen leading causes, as shares of all accidents.
WITH causes AS (
    SELECT cause_code_individual AS code, count(*) AS accidents,
           (SELECT count(*) FROM party_rows WHERE party_seq = 1) AS whole,
           sum(count(*)) OVER (ORDER BY count(*) DESC, cause_code_individual) AS so_far
    FROM party_rows WHERE party_seq = 1 AND cause_code_individual IS NOT NULL GROUP BY cause_code_individual
)
SELECT code AS cause_code, label AS cause_label, accidents,
       (20000 * accidents + whole) // (2 * whole) / 100 AS share_pct,
       (20000 * so_far + whole) // (2 * whole) / 100 AS cumulative_pct
FROM causes LEFT JOIN cause_labels USING (code)
ORDER BY so_far
LIMIT 15
