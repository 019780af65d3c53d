-- Parties with their vehicle labels.
SELECT accident_id, cause_code_individual, (SELECT label FROM vehicle_labels WHERE code = vehicle_code) AS vehicle_label
FROM ${parties_table}
