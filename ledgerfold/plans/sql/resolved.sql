-- uses: procedure_walk
SELECT * FROM procedure_walk WHERE queue = 'time' AND call_id IS NULL
