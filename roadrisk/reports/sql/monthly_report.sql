-- Accidents and casualties per month value; the ratio is rounded half up in integers.
SELECT month, count(*) AS accidents, sum(p.deaths_24h)::BIGINT AS deaths, sum(p.injuries)::BIGINT AS injuries,
       (sum(p.deaths_24h) + sum(p.injuries))::BIGINT AS casualties,
       sign(casualties) * ((200 * abs(casualties) + accidents) // (2 * accidents)) / 100 AS casualties_per_accident
FROM party_rows p
WHERE party_seq = 1
GROUP BY month
ORDER BY month NULLS FIRST
