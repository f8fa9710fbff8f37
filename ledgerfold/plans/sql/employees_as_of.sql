-- uses: employee_versions
SELECT employee_id, employee_name, salary, bonus, valid_from AS changed_at
FROM employee_versions
WHERE (valid_from > TIMESTAMP '2025-07-01' OR valid_to <= TIMESTAMP '2025-07-01') IS NOT TRUE
