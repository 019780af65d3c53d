-- Every field of every record as (name, is it null, is it suspect), counted per year.
WITH causes AS (SELECT code FROM cause_labels),
findings AS (
    SELECT roc_year, unnest([
        ('party_seq', party_seq IS NULL, party_seq < 1),
        ('month', month IS NULL, month NOT BETWEEN 1 AND 12),
        ('day', day IS NULL, day NOT BETWEEN 1 AND 31),
        ('hour', hour IS NULL, hour NOT BETWEEN 0 AND 23),
        ('minute', minute IS NULL, minute NOT BETWEEN 0 AND 59),
        ('district', district IS NULL, district = ''),
        ('location', location IS NULL, location = ''),
        ('severity_code', severity_code IS NULL, severity_code NOT BETWEEN 1 AND 2),
        ('deaths_24h', deaths_24h IS NULL, false),
        ('deaths_2_30d', deaths_2_30d IS NULL, false),
        ('injuries', injuries IS NULL, false),
        ('weather_code', weather_code IS NULL, weather_code NOT BETWEEN 1 AND 9),
        ('speed_limit', speed_limit IS NULL, speed_limit > 110),
        ('lon', lon IS NULL, isnan(lon) OR abs(lon) > 180),
        ('lat', lat IS NULL, isnan(lat) OR abs(lat) > 90),
        ('vehicle_code', vehicle_code IS NULL, vehicle_code NOT IN (SELECT code FROM vehicle_labels)),
        ('gender_code', gender_code IS NULL, gender_code NOT BETWEEN 1 AND 5),
        ('age', age IS NULL, age < 0),
        ('injury_code', injury_code IS NULL, false),
        ('cause_code_individual', cause_code_individual IS NULL, cause_code_individual NOT IN (FROM causes)),
        ('cause_code_main', cause_code_main IS NULL, cause_code_main NOT IN (FROM causes)),
        ('drinking_code', drinking_code IS NULL, false),
        ('license_code', license_code IS NULL, false),
        ('hit_and_run_code', hit_and_run_code IS NULL, false)
    ]) AS finding
    FROM party_rows
)
SELECT roc_year, finding[1] AS field_name, count(*) AS records, count(*) FILTER (finding[2]) AS null_values,
       count(*) FILTER (NOT finding[2] AND finding[3]) AS suspect_values
FROM findings
GROUP BY roc_year, field_name
