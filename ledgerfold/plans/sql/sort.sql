SELECT DISTINCT * FROM employee_changes ORDER BY edited_time, change_id
