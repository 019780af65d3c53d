-- Accidents per hour value.
SELECT hour, count(*) AS accidents, (20000 * accidents + whole) // (2 * whole) / 100 AS share_pct
FROM (SELECT hour, count(*) OVER () AS whole FROM party_rows WHERE party_seq = 1)
GROUP BY hour, whole
ORDER BY hour NULLS FIRST
