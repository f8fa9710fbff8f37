-- uses: audit_delete
SELECT * FROM audit_delete WHERE old_bonus <= 0 AND old_salary < 80000
