-- All parties of the focus area's accidents.
SELECT row_pos, accident_id, party_seq, cause_code_individual, label AS vehicle_label
FROM ${clean_parties} LEFT JOIN vehicle_labels ON code = vehicle_code
WHERE accident_id IN (SELECT accident_id FROM ${filter_accidents})
