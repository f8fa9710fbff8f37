-- The two literal rows of the year-end statement.
SELECT
    coalesce(max(employee_id), 0) + unnest([1, 2]) AS employee_id,
    unnest(['New Hire', NULL]) AS employee_name,
    unnest([42000, 39000]) AS salary,
    unnest([1500, NULL]) AS bonus
FROM (SELECT employee_id FROM employees UNION ALL SELECT employee_id FROM employee_changes)
