-- The ten most frequent vehicle labels among the parties of accidents with a valid month.
SELECT (row_number() OVER (ORDER BY count(*) DESC, vehicle_label))::INT AS vehicle_rank,
       vehicle_label, count(*) AS parties
FROM ${labelled_parties} SEMI JOIN ${whole_year_accidents} USING (accident_id)
WHERE vehicle_label IS NOT NULL
GROUP BY vehicle_label
ORDER BY vehicle_rank
LIMIT 10
