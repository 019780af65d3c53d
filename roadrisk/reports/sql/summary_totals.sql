-- Totals over all accidents.
SELECT count(*) AS total_accidents,
       count(*) FILTER (severity_code = 1) AS a1_accidents,
       count(*) FILTER (severity_code = 2) AS a2_accidents,
       coalesce(sum(deaths_24h), 0)::BIGINT AS deaths_24h,
       coalesce(sum(deaths_2_30d), 0)::BIGINT AS deaths_2_30d,
       coalesce(sum(injuries), 0)::BIGINT AS injuries
FROM party_rows
WHERE party_seq = 1
