-- uses: logged_fillups
SELECT fillup_id, car_id, current_miles, gallons, current_miles / gallons AS trip_mpg FROM logged_fillups
