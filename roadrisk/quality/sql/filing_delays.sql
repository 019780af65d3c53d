-- How soon each district's accidents were first sent.
WITH delays AS (
    SELECT district,
           CASE WHEN hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
               THEN floor(epoch(sent_at)) - epoch(date + make_time(hour, minute, 0))
           END AS seconds
    FROM ${feed_records}
    WHERE party_seq = 1
)
SELECT district, count(*) AS accidents, count(*) FILTER (seconds >= 0) AS timed_accidents,
       (20000 * count(*) FILTER (seconds BETWEEN 0 AND 3600) + timed_accidents)
           // nullif(2 * timed_accidents, 0) / 100 AS within_hour_pct,
       (20000 * count(*) FILTER (seconds BETWEEN 0 AND 86400) + timed_accidents)
           // nullif(2 * timed_accidents, 0) / 100 AS within_day_pct,
       (20000 * count(*) FILTER (seconds BETWEEN 0 AND 604800) + timed_accidents)
           // nullif(2 * timed_accidents, 0) / 100 AS within_week_pct,
       max(seconds) FILTER (seconds >= 0) / 3600 AS longest_delay_hours
FROM delays
GROUP BY district
