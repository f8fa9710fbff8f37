-- uses: stream_audit, employee_merge
WITH booked AS (
    SELECT * FROM employees ANTI JOIN stream_audit USING (employee_id)
    UNION ALL
    SELECT employee_id, new_name, new_salary, new_bonus
    FROM stream_audit
    QUALIFY change_id = max(change_id) OVER (PARTITION BY employee_id) AND op != 'delete'
)
SELECT
    employee_id,
    CASE WHEN o.employee_id IS NULL THEN 'insert' WHEN n.employee_id IS NULL THEN 'delete' ELSE 'update' END AS op,
    o.employee_name AS old_name, n.employee_name AS new_name,
    o.salary AS old_salary, n.salary AS new_salary, o.bonus AS old_bonus, n.bonus AS new_bonus
FROM booked AS o
FULL JOIN employee_merge AS n USING (employee_id)
WHERE op != 'update' OR (old_name, old_salary, old_bonus) IS DISTINCT FROM (new_name, new_salary, new_bonus)
