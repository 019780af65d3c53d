-- Parties per gender code, as shares of all parties.
SELECT gender_code,
       CASE gender_code WHEN 1 THEN '男性' WHEN 2 THEN '女性' WHEN 3 THEN '非自然人（物/動物等）'
                        WHEN 4 THEN '肇事逃逸尚未查獲' WHEN 5 THEN '其他' END AS gender_label,
       count(*) AS parties, (20000 * parties + whole) // (2 * whole) / 100 AS share_pct
FROM (SELECT gender_code, count(*) OVER () AS whole FROM party_rows)
WHERE gender_code IS NOT NULL
GROUP BY gender_code, whole
ORDER BY parties DESC, gender_code
