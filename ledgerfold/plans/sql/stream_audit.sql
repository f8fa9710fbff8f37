-- uses: judged_changes
SELECT * EXCLUDE (queue, reason) FROM judged_changes WHERE queue = 'arrival' AND reason IS NULL
