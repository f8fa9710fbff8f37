-- uses: blended_fillups
SELECT fillup_id, entry_id, car_id, trip_mpg, mpg_after FROM blended_fillups WHERE queue = 'arrival'
