-- The entries that the fill-up log accepts.
-- uses: coerce_types
SELECT *
FROM coerce_types
WHERE fillup_id IS NOT NULL
    AND car_id IN (SELECT car_id FROM cars)
    AND grade_id IN (SELECT grade_id FROM fuel_grades)
    AND gallons IS DISTINCT FROM 0
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY fillup_id)
