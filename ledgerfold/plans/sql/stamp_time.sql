SELECT *, TIMESTAMP '2026-01-01' AS edited_time FROM employees
