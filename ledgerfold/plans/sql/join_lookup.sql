SELECT entry_id, car_id, (SELECT mpg FROM cars WHERE cars.car_id = fillups.car_id) AS mpg FROM fillups
