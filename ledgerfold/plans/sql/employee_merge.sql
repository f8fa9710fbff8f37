-- uses: employee_events
SELECT employee_id, employee_name, salary, bonus, change_id AS last_change_id
FROM employee_events
WHERE op != 'delete' AND next_op IS NULL
