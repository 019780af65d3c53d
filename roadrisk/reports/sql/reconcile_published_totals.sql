-- Each year's totals beside the sum of the lines that the annual reports have for them.
WITH totals AS (
    SELECT year,
           count(*) AS total_accidents,
           count(*) FILTER (severity = 'A1') AS a1_accidents,
           count(*) FILTER (severity = 'A2') AS a2_accidents,
           coalesce(sum(deaths_24h), 0)::BIGINT AS deaths_24h,
           coalesce(sum(deaths_2_30d), 0)::BIGINT AS deaths_2_30d,
           coalesce(sum(injuries), 0)::BIGINT AS injuries
    FROM ${accidents_table} GROUP BY year
),
stated AS (SELECT year, lower(trim(item)) AS item, sum(amount)::BIGINT AS published FROM published_totals GROUP BY ALL)
SELECT year, item, computed, published, computed - published AS difference,
       100::DOUBLE * (computed - published) / nullif(published, 0) AS difference_pct,
       CASE WHEN published IS NULL THEN 'not_published'
            WHEN computed IS NULL THEN 'not_in_register'
            WHEN computed = published THEN 'equal'
            ELSE 'differs'
       END AS status
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (year)) INTO NAME item VALUE computed) FULL JOIN stated USING (year, item)
