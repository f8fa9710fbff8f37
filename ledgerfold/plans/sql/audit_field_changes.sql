-- uses: audit_trail
SELECT
    change_id, field_name, employee_id, old_value, new_value, edited_by,
    row_number() OVER field > 1 AND lag(old_value) OVER field IS NOT DISTINCT FROM new_value AS is_revert
FROM (
    SELECT
        *,
        unnest(['name', 'salary', 'bonus']) AS field_name,
        unnest([old_name, old_salary::VARCHAR, old_bonus::VARCHAR]) AS old_value,
        unnest([new_name, new_salary::VARCHAR, new_bonus::VARCHAR]) AS new_value
    FROM audit_trail
    WHERE op = 'update'
)
WHERE old_value IS DISTINCT FROM new_value
WINDOW field AS (PARTITION BY employee_id, field_name ORDER BY edited_time, change_id)
