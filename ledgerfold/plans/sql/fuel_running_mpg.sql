-- uses: blended_fillups
SELECT fillup_id, car_id, day_ended, trip_mpg, mpg_before, mpg_after FROM blended_fillups WHERE queue = 'time'
