-- One row per first party.
SELECT accident_id, year, month, day, hour, minute, weekday, time_period, district, location,
       deaths_24h, deaths_2_30d, injuries, weather_code, is_rain, speed_limit,
       cause_code_individual AS cause_code, vehicle_code AS first_vehicle_code, lon, lat,
       CASE WHEN severity_code IN (1, 2) THEN 'A' || severity_code END AS severity,
       date,
       '星期' || substr('一二三四五六日', weekday + 1, 1) AS weekday_name,
       coalesce(deaths_24h::BIGINT + deaths_2_30d > 0, false)::INT AS is_fatal
FROM ${clean_parties}
WHERE party_seq = 1
