-- Districts by accidents, with share and running share.
WITH districts AS (
    SELECT district, count(*) AS accidents, sum(deaths_24h)::BIGINT AS deaths, sum(injuries)::BIGINT AS injuries,
           sum(count(*)) OVER () AS whole,
           sum(count(*)) OVER (ORDER BY count(*) DESC, district NULLS LAST) AS so_far
    FROM party_rows WHERE party_seq = 1 GROUP BY district
)
SELECT * EXCLUDE (whole, so_far),
       (20000 * accidents + whole) // (2 * whole) / 100 AS share_pct,
       (20000 * so_far + whole) // (2 * whole) / 100 AS cumulative_pct
FROM districts
ORDER BY so_far
