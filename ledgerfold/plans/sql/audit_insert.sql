SELECT
    employee_id, 'insert' AS op, NULL::VARCHAR AS old_name, employee_name AS new_name,
    NULL::INT AS old_salary, salary AS new_salary, NULL::INT AS old_bonus, bonus AS new_bonus,
    'batch_admin' AS edited_by, TIMESTAMP '2026-01-01' AS edited_time
FROM employees
