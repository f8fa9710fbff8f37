-- Each car's fill-ups blended one at a time, in two orders: by the end of the trip, and by arrival.
-- uses: logged_fillups
WITH RECURSIVE queued AS MATERIALIZED (
    SELECT
        *,
        current_miles / gallons AS trip_mpg,
        row_number() OVER (
            PARTITION BY queue, car_id ORDER BY IF(queue = 'arrival', entry_id, 0), day_ended NULLS LAST, fillup_id
        ) AS turn
    FROM (SELECT unnest(['time', 'arrival']) AS queue, * FROM logged_fillups)
),
walk (queue, car_id, turn, mpg_before, mpg_after) AS (
    SELECT unnest(['time', 'arrival']), car_id, 0::BIGINT, NULL::DOUBLE, mpg FROM cars
    UNION ALL
    SELECT f.queue, f.car_id, f.turn, w.mpg_after, (f.trip_mpg + w.mpg_after) / 2
    FROM walk AS w
    JOIN queued AS f ON f.queue = w.queue AND f.car_id = w.car_id AND f.turn = w.turn + 1
)
SELECT * FROM queued JOIN walk USING (queue, car_id, turn)
