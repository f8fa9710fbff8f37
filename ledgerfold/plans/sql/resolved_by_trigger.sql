-- uses: trigger_walk
SELECT * FROM trigger_walk WHERE queue = 'time' AND call_id IS NULL
