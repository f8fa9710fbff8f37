SELECT
    employee_id, 'delete' AS op, employee_name AS old_name, NULL::VARCHAR AS new_name,
    salary AS old_salary, NULL::INT AS new_salary, bonus AS old_bonus, NULL::INT AS new_bonus,
    'batch_admin' AS edited_by, TIMESTAMP '2026-01-01' AS edited_time
FROM employees
