-- The feed's accidents, each with the records that follow it in its delivery.
WITH records AS (
    SELECT *, max(feed_pos) FILTER (party_seq = 1) OVER (PARTITION BY delivery_id ORDER BY feed_pos) AS opening
    FROM ${feed_records}
)
SELECT a.feed_pos, a.delivery_id, a.date, a.district,
       coalesce(a.deaths_24h::BIGINT + a.deaths_2_30d > 0, false)::INT AS is_fatal,
       count(*) AS party_count, max(p.feed_pos) AS last_feed_pos, count(DISTINCT p.vehicle_code) AS vehicle_kinds
FROM records a JOIN records p ON p.opening = a.feed_pos
GROUP BY ALL
