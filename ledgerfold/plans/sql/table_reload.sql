-- uses: fuel_store_reload
SELECT *
FROM cars
WHERE car_id IN (SELECT row_id FROM fuel_store_reload WHERE table_name = 'cars' AND status = 'loaded')
