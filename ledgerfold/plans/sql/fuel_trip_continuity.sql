-- uses: logged_fillups
SELECT
    fillup_id,
    unnest(list_distinct([
        IF(gap_miles > 2, 'miles_missing', NULL),
        IF(gap_miles < -2, 'miles_backwards', NULL),
        IF(day_started < previous_end, 'overlap', NULL),
        IF(day_started > day_ended, 'reversed', NULL)
    ])) AS problem,
    car_id, previous_fillup_id, gap_miles
FROM (
    SELECT
        *,
        lag(fillup_id) OVER car AS previous_fillup_id,
        lag(day_ended) OVER car AS previous_end,
        past_miles - lag(past_miles::BIGINT + current_miles) OVER car AS gap_miles
    FROM logged_fillups
    WHERE day_ended IS NOT NULL
    WINDOW car AS (PARTITION BY car_id ORDER BY day_ended, fillup_id)
)
