-- Each district's days against the same weekday of the eight weeks before, if the register covers them.
WITH days AS (
    SELECT district, date, count(*) AS accidents, sum(is_rain)::BIGINT AS rain_accidents
    FROM ${accidents_table} WHERE date IS NOT NULL AND district IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT d.*, coalesce(sum(e.accidents), 0) / 8 AS usual
    FROM days d
    LEFT JOIN days e ON e.district = d.district AND isodow(e.date) = isodow(d.date) AND d.date - e.date BETWEEN 7 AND 56
    WHERE d.date - 56 >= (SELECT min(date) FROM days f WHERE f.district = d.district)
      AND (SELECT count(DISTINCT date) FROM ${accidents_table} c WHERE d.date - c.date IN range(7, 57, 7)) = 8
    GROUP BY ALL
)
SELECT *, (accidents - usual) / sqrt(usual + accidents / 8) AS score FROM compared WHERE accidents >= 5 AND score >= 3
