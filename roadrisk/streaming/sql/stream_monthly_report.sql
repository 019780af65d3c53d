-- The feed's totals per month value.
SELECT month, count(*) AS accidents, count(*) FILTER (weather_code = 6) AS rain_accidents,
       sum(f.deaths_24h)::BIGINT AS deaths, sum(f.injuries)::BIGINT AS injuries,
       (sum(f.deaths_24h) + sum(f.injuries))::BIGINT AS casualties,
       sign(casualties) * ((200 * abs(casualties) + accidents) // (2 * accidents)) / 100 AS casualties_per_accident
FROM ${feed_records} f
WHERE party_seq = 1
GROUP BY month
