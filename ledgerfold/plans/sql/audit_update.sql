SELECT
    employee_id, 'update' AS op, employee_name AS old_name, employee_name AS new_name,
    salary AS old_salary, salary + IF(salary BETWEEN 30000 AND 60000 AND bonus < 2000, 1000, 0) AS new_salary,
    bonus AS old_bonus, IF(salary >= 30000 AND salary < 45000, 888, bonus) AS new_bonus,
    'batch_admin' AS edited_by, TIMESTAMP '2026-01-01' AS edited_time
FROM employees
WHERE salary BETWEEN 30000 AND 60000
