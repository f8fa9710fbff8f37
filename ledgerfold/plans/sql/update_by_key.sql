SELECT car_id, car_type, IF(entry_id IS NULL, miles, past_miles + current_miles) AS miles, mpg
FROM cars
LEFT JOIN (FROM fillups QUALIFY entry_id = max(entry_id) OVER (PARTITION BY car_id)) USING (car_id)
