-- Runs of a location's accidents between gaps of more than an hour.
WITH timed AS (
    SELECT feed_pos, location, injuries, date + to_minutes(60 * hour::BIGINT + minute) AS happened
    FROM ${feed_records}
    WHERE party_seq = 1 AND date IS NOT NULL AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59 AND location != ''
),
gaps AS (
    SELECT *, happened - lag(happened) OVER (PARTITION BY location ORDER BY happened, feed_pos) AS gap
    FROM timed
),
chains AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1 HOUR) OVER (PARTITION BY location ORDER BY happened, feed_pos) AS chain
    FROM gaps
)
SELECT location, min(happened) AT TIME ZONE 'UTC' AS first_at, max(happened) AT TIME ZONE 'UTC' AS last_at,
       count(*) AS accidents, coalesce(sum(injuries), 0)::BIGINT AS injuries
FROM chains
GROUP BY location, chain
HAVING count(*) >= 2
