SELECT * FROM employee_changes WHERE op = 'update' AND bonus = 0
