-- Accidents by first category and each distinct category among the other parties.
WITH parties AS (SELECT * FROM ${clean_parties}),
others AS (
    SELECT DISTINCT accident_id, vehicle_category AS other_category
    FROM parties WHERE party_seq IS DISTINCT FROM 1 AND vehicle_category IS NOT NULL
)
SELECT vehicle_category AS first_category, other_category, count(*) AS accidents,
       count(*) FILTER (deaths_24h::BIGINT + deaths_2_30d > 0) AS fatal_accidents,
       (20000 * fatal_accidents + accidents) // (2 * accidents) / 100 AS fatal_pct
FROM parties LEFT JOIN others USING (accident_id)
WHERE party_seq = 1
GROUP BY first_category, other_category
