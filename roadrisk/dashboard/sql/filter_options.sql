-- The districts and listed vehicle categories of all accidents.
WITH accidents AS (SELECT * FROM ${labelled_accidents}),
options AS (
    SELECT 'district' AS option_kind, district AS option_value FROM accidents
    UNION
    SELECT 'vehicle_category', vehicle_category FROM accidents
)
SELECT *, (row_number() OVER (PARTITION BY option_kind ORDER BY option_value))::INT AS option_no
FROM options
WHERE option_value IS NOT NULL
