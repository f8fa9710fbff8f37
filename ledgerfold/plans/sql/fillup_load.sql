-- uses: coerce_types, logged_fillups
SELECT
    entry_id, f.fillup_id, f.car_id, l.past_miles, l.current_miles,
    CASE
        WHEN f.fillup_id IS NULL OR f.car_id IS NULL OR f.grade_id IS NULL THEN 'missing_value'
        WHEN entry_id NOT IN (SELECT entry_id FROM coerce_types) THEN 'bad_number'
        WHEN f.car_id NOT IN (SELECT car_id FROM cars) THEN 'unknown_car'
        WHEN f.grade_id NOT IN (SELECT grade_id FROM fuel_grades) THEN 'unknown_grade'
        WHEN f.gallons = 0 THEN 'zero_gallons'
        WHEN l.fillup_id IS NULL THEN 'duplicate_key'
        ELSE 'accepted'
    END AS status
FROM fillups AS f
LEFT JOIN logged_fillups AS l USING (entry_id)
