-- uses: audit_update
SELECT * FROM audit_update WHERE old_salary BETWEEN 30000 AND 60000
