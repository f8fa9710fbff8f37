-- uses: employee_merge
SELECT
    employee_id,
    CASE WHEN o.employee_id IS NULL THEN 'insert' WHEN n.employee_id IS NULL THEN 'delete' ELSE 'update' END AS op,
    o.employee_name AS old_name, n.employee_name AS new_name,
    o.salary AS old_salary, n.salary AS new_salary, o.bonus AS old_bonus, n.bonus AS new_bonus
FROM employees AS o
FULL JOIN employee_merge AS n USING (employee_id)
WHERE op != 'update'
    OR old_name IS DISTINCT FROM new_name
    OR old_salary IS DISTINCT FROM new_salary
    OR old_bonus IS DISTINCT FROM new_bonus
