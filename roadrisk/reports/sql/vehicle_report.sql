-- Parties per vehicle code, as shares of the parties that have one.
SELECT vehicle_code, label AS vehicle_label, count(*) AS parties,
       (20000 * parties + whole) // (2 * whole) / 100 AS share_pct
FROM (SELECT vehicle_code, count(*) OVER () AS whole FROM party_rows WHERE vehicle_code IS NOT NULL)
LEFT JOIN vehicle_labels ON code = vehicle_code
GROUP BY vehicle_code, label, whole
ORDER BY parties DESC, vehicle_code
