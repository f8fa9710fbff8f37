-- uses: fuel_trip_mpg
SELECT
    fillup_id, car_id, trip_mpg, median(trip_mpg) OVER car AS median_mpg,
    IF(trip_mpg > median_mpg, 'high', 'low') AS side
FROM fuel_trip_mpg
WHERE gallons > 0 AND current_miles >= 0
WINDOW car AS (PARTITION BY car_id)
QUALIFY count(*) OVER car >= 5 AND (trip_mpg > 2 * median_mpg OR trip_mpg < median_mpg / 2)
