-- The stored rows and the applied changes, each with the employee's next change.
-- uses: audit_trail
SELECT *, lead(edited_time) OVER in_order AS next_time, lead(op) OVER in_order AS next_op
FROM (
    SELECT *, 'stored' AS op FROM employees
    UNION ALL BY NAME
    SELECT employee_id, new_name AS employee_name, new_salary AS salary, new_bonus AS bonus, op, change_id, edited_time
    FROM audit_trail
)
WINDOW in_order AS (PARTITION BY employee_id ORDER BY edited_time NULLS FIRST, change_id)
