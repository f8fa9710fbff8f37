SELECT
    table_name, row_id,
    CASE
        WHEN length(rtrim(label, ' ')) > 40 THEN 'too_long'
        WHEN NOT finite THEN 'bad_number'
        ELSE 'loaded'
    END AS status
FROM (
    SELECT 'cars' AS table_name, car_id AS row_id, car_type AS label, isfinite(miles) AND isfinite(mpg) AS finite
    FROM cars
    UNION ALL
    SELECT 'fuel_grades', grade_id, grade_name, isfinite(price_per_gallon) FROM fuel_grades
)
