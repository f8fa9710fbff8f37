-- uses: judged_changes
SELECT * EXCLUDE (queue, reason) FROM judged_changes WHERE queue = 'time' AND reason IS NULL
