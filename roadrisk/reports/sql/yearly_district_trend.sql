-- Each district's year beside its previous calendar year.
WITH years AS (
    SELECT year, district, count(*) AS accidents, sum(is_fatal)::BIGINT AS fatal_accidents
    FROM ${accidents_table} WHERE year IS NOT NULL AND district IS NOT NULL GROUP BY ALL
)
SELECT y.*,
       (row_number() OVER (PARTITION BY y.year ORDER BY y.accidents DESC, y.district))::INT AS district_rank,
       coalesce(p.accidents, 0) AS previous_accidents,
       100 * (y.accidents - p.accidents) / p.accidents AS change_pct
FROM years y LEFT JOIN years p ON p.district = y.district AND p.year = y.year - 1
