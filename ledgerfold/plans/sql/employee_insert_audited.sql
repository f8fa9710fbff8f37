-- uses: open_positions
SELECT
    employee_id, 'insert' AS op, NULL::VARCHAR AS old_name, employee_name AS new_name,
    NULL::INT AS old_salary, salary AS new_salary, NULL::INT AS old_bonus, bonus AS new_bonus,
    'batch_admin' AS edited_by, TIMESTAMP '2026-01-01' AS edited_time
FROM (
    SELECT * FROM open_positions
    UNION ALL
    SELECT employee_id, employee_name, salary, bonus
    FROM employee_changes
    WHERE op = 'insert'
        AND employee_id IS NOT NULL
        AND employee_id NOT IN (SELECT employee_id FROM employees)
        AND coalesce(length(rtrim(employee_name, ' ')), 0) <= 20
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id) = 1
)
