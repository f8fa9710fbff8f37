-- uses: employee_events
SELECT
    employee_id,
    row_number() OVER (PARTITION BY employee_id ORDER BY edited_time NULLS FIRST, change_id) AS version_no,
    employee_name, salary, bonus, edited_time AS valid_from, next_time AS valid_to, next_op AS ended_by
FROM employee_events
WHERE op != 'delete'
