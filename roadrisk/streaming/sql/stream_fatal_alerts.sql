-- The feed's fatal accidents with their labels.
SELECT feed_pos, sent_at, date, district, location, lon, lat, deaths_24h::BIGINT + deaths_2_30d AS deaths,
       (SELECT label FROM cause_labels WHERE code = cause_code_individual) AS cause_label,
       (SELECT label FROM vehicle_labels WHERE code = vehicle_code) AS vehicle_label
FROM ${feed_records}
WHERE party_seq = 1 AND deaths > 0
