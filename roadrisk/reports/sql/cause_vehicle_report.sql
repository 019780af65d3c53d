-- The five leading vehicle codes among all parties with each of the five leading causes.
WITH pairs AS (
    SELECT cause_code, cause_label, accidents, vehicle_code, count(*) AS parties,
           sum(count(*)) OVER (PARTITION BY cause_code) AS whole
    FROM party_rows
    JOIN (SELECT * FROM ${cause_report} ORDER BY accidents DESC, cause_code LIMIT 5)
      ON cause_code = cause_code_individual
    GROUP BY cause_code, cause_label, accidents, vehicle_code
)
SELECT cause_code, cause_label,
       (row_number() OVER (PARTITION BY cause_code ORDER BY parties DESC, vehicle_code))::INT AS vehicle_rank,
       vehicle_code, label AS vehicle_label, parties, (20000 * parties + whole) // (2 * whole) / 100 AS share_pct
FROM pairs LEFT JOIN vehicle_labels ON code = vehicle_code
WHERE vehicle_code IS NOT NULL
QUALIFY vehicle_rank <= 5
ORDER BY accidents DESC, cause_code, vehicle_rank
