-- Rainy accidents per month value.
SELECT month, count(*) AS accidents, count(*) FILTER (weather_code = 6) AS rain_accidents,
       (20000 * rain_accidents + accidents) // (2 * accidents) / 100 AS rain_pct
FROM party_rows
WHERE party_seq = 1
GROUP BY month
ORDER BY month NULLS FIRST
