-- uses: blended_fillups
SELECT car_id, car_type, miles, IF(turn IS NULL, mpg, mpg_after) AS mpg, coalesce(turn, 0) AS fillup_count
FROM cars
LEFT JOIN (FROM blended_fillups WHERE queue = 'time' QUALIFY turn = max(turn) OVER (PARTITION BY car_id)) USING (car_id)
