-- Monthly totals of the register as filed, beside those of the revised register.
WITH sides AS (
    SELECT false AS revised, * FROM party_rows UNION ALL BY NAME SELECT true AS revised, * FROM ${upsert_revisions}
),
accidents AS (
    SELECT *, coalesce(deaths_24h::BIGINT, 0) + coalesce(deaths_2_30d, 0) AS deaths FROM sides WHERE party_seq = 1
)
SELECT try(roc_year + 1911) AS year, month,
       count(*) FILTER (NOT revised) AS accidents_before,
       count(*) FILTER (revised) AS accidents_after,
       coalesce(sum(deaths) FILTER (NOT revised), 0)::BIGINT AS deaths_before,
       coalesce(sum(deaths) FILTER (revised), 0)::BIGINT AS deaths_after,
       coalesce(sum(injuries) FILTER (NOT revised), 0)::BIGINT AS injuries_before,
       coalesce(sum(injuries) FILTER (revised), 0)::BIGINT AS injuries_after,
       [accidents_before, deaths_before, injuries_before]
           != [accidents_after, deaths_after, injuries_after] AS is_changed
FROM accidents
GROUP BY year, month
