-- uses: fuel_store_reload, coerce_types
WITH RECURSIVE loaded AS (SELECT table_name, row_id FROM fuel_store_reload WHERE status = 'loaded'),
queued AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY day_ended NULLS LAST, fillup_id) AS turn
    FROM (
        FROM coerce_types
        WHERE fillup_id IS NOT NULL
            AND car_id IN (SELECT row_id FROM loaded WHERE table_name = 'cars')
            AND grade_id IN (SELECT row_id FROM loaded WHERE table_name = 'fuel_grades')
            AND gallons IS DISTINCT FROM 0
        QUALIFY entry_id = min(entry_id) OVER (PARTITION BY fillup_id)
    )
),
walk AS (
    SELECT car_id, car_type, miles, mpg, 0::BIGINT AS log_rows
    FROM cars
    WHERE car_id IN (SELECT row_id FROM loaded WHERE table_name = 'cars')
    UNION ALL
    SELECT w.car_id, w.car_type, w.miles, (f.current_miles / f.gallons + w.mpg) / 2, f.turn
    FROM walk AS w
    JOIN queued AS f ON f.car_id = w.car_id AND f.turn = w.log_rows + 1
)
SELECT *, (SELECT count(*) FROM fillups AS f WHERE f.car_id = w.car_id) - log_rows AS rejected_rows
FROM (FROM walk QUALIFY log_rows = max(log_rows) OVER (PARTITION BY car_id)) AS w
