-- District totals of the fully revised register.
SELECT district, count(*) AS accidents, count(*) FILTER (r.deaths_24h::BIGINT + r.deaths_2_30d > 0) AS fatal_accidents,
       coalesce(sum(r.deaths_24h), 0)::BIGINT AS deaths_24h,
       coalesce(sum(r.deaths_2_30d), 0)::BIGINT AS deaths_2_30d,
       coalesce(sum(r.injuries), 0)::BIGINT AS injuries
FROM ${upsert_revisions} r
WHERE party_seq = 1
GROUP BY district
