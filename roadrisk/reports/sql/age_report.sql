-- Parties per age band, as shares of all parties.
SELECT age_band, count(*) AS parties, (20000 * parties + whole) // (2 * whole) / 100 AS share_pct
FROM (SELECT age, count(*) OVER () AS whole FROM party_rows)
JOIN (VALUES (0, 17, '未滿18歲'), (18, 30, '18-30歲'), (31, 45, '31-45歲'), (46, 60, '46-60歲'), (61, NULL, '60歲以上'))
    bands(youngest, oldest, age_band) ON age BETWEEN youngest AND coalesce(oldest, age)
GROUP BY youngest, age_band, whole
ORDER BY youngest
