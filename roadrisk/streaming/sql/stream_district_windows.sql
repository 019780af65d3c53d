-- Each accident counted in the spans that start in its hour and the two before.
SELECT (date + to_hours(hour - back)) AT TIME ZONE 'UTC' AS window_start, district, count(*) AS accidents,
       count(*) FILTER (weather_code = 6) AS rain_accidents, coalesce(sum(injuries), 0)::BIGINT AS injuries
FROM ${feed_records}, range(3) spans(back)
WHERE party_seq = 1 AND date IS NOT NULL AND hour BETWEEN 0 AND 23
GROUP BY window_start, district
