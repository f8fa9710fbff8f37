-- uses: typed_requests
SELECT request_id, first_name, last_name, date_of_birth
FROM typed_requests
ANTI JOIN contacts USING (first_name, last_name, date_of_birth)
