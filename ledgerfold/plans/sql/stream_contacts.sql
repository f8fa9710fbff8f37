-- uses: contact_insert_result
SELECT contact_id, request_id, first_name, last_name, date_of_birth, allow_phone, created_at
FROM contact_insert_result
WHERE status = 'inserted'
