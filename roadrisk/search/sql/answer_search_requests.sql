-- Every request's page, cut from the full sorted list of its matches.
WITH requests AS (
    SELECT * REPLACE (coalesce(page_limit, 100) AS page_limit, coalesce(page_offset, 0)::BIGINT AS page_offset),
           coalesce(month, 1) BETWEEN 1 AND 12 AND coalesce(hour, 0) BETWEEN 0 AND 23
           AND coalesce(severity, 'A1') IN ('A1', 'A2')
           AND coalesce(page_limit, 100) BETWEEN 1 AND 1000 AND coalesce(page_offset, 0) >= 0 AS is_valid
    FROM search_requests
),
matches AS (
    SELECT request_id, accident_id,
           row_number() OVER (
               PARTITION BY request_id ORDER BY date NULLS FIRST, a.hour NULLS FIRST, minute NULLS FIRST, accident_id
           ) AS match_no
    FROM requests r
    JOIN ${accidents_table} a
      ON (r.month IS NULL OR r.month = a.month) AND (r.district IS NULL OR r.district = a.district)
     AND (r.severity IS NULL OR r.severity = a.severity) AND (r.hour IS NULL OR r.hour = a.hour)
    WHERE is_valid
)
SELECT r.request_id, is_valid,
       CASE WHEN is_valid THEN (SELECT count(*) FROM matches t WHERE t.request_id = r.request_id) END AS total,
       coalesce(match_no, 0) AS match_no, accident_id
FROM requests r
LEFT JOIN matches m ON m.request_id = r.request_id AND m.match_no BETWEEN page_offset + 1 AND page_offset + page_limit
