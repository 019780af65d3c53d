-- One row per record.
SELECT accident_id, party_seq, vehicle_code, vehicle_category, gender_code, age, injury_code,
       cause_code_individual, cause_code_main, drinking_code, license_code, hit_and_run_code
FROM ${clean_parties}
