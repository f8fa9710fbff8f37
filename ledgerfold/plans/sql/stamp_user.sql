SELECT *, 'batch_admin' AS edited_by FROM employees
