-- uses: blended_fillups
SELECT
    car_id,
    list_reduce(
        list_prepend(mpg, list(trip_mpg ORDER BY turn) FILTER (trip_mpg IS NOT NULL)),
        lambda figure, trip: (trip + figure) / 2
    ) AS repaired_mpg,
    arg_min(fillup_id, turn) FILTER (trip_mpg IS NULL) AS lost_by_fillup_id,
    count(*) FILTER (trip_mpg IS NULL) AS unmeasured_fillups
FROM cars
JOIN blended_fillups USING (car_id)
WHERE queue = 'time' AND mpg IS NOT NULL
GROUP BY car_id, mpg
HAVING unmeasured_fillups > 0
