-- uses: coerce_types
SELECT *
FROM coerce_types
WHERE fillup_id IS NOT NULL AND car_id IS NOT NULL AND grade_id IS NOT NULL AND gallons IS DISTINCT FROM 0
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY fillup_id)
