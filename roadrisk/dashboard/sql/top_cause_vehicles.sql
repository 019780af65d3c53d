-- The three leading vehicle labels for each of the five leading listed causes.
WITH involved AS (
    SELECT *, count(*) OVER (PARTITION BY cause_code) AS whole
    FROM ${labelled_parties} SEMI JOIN ${whole_year_accidents} USING (accident_id)
    JOIN ${top_causes} ON cause_code = cause_code_individual AND cause_rank <= 5
)
SELECT cause_rank, cause_code, cause_label, vehicle_label, count(*) AS parties,
       (20000 * parties + whole) // (2 * whole) / 100 AS share_pct
FROM involved
WHERE vehicle_label IS NOT NULL
GROUP BY cause_rank, cause_code, cause_label, vehicle_label, whole
QUALIFY row_number() OVER (PARTITION BY cause_code ORDER BY count(*) DESC, vehicle_label) <= 3
ORDER BY cause_rank, parties DESC, vehicle_label
