-- uses: judged_changes
SELECT change_id, op, employee_id, edited_time, reason FROM judged_changes WHERE queue = 'time' AND reason IS NOT NULL
