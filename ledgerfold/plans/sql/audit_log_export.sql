-- uses: audit_trail
SELECT row_number() OVER (ORDER BY edited_time, change_id) AS line_no, * FROM audit_trail
