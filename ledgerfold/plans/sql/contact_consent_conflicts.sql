-- uses: typed_requests, contact_insert_result, contact_insert_if_absent
SELECT
    c.contact_id, c.allow_phone AS stored_allow_phone, request_id, r.created_at AS requested_at,
    count(*) OVER (PARTITION BY c.contact_id) AS duplicate_count
FROM typed_requests AS r
JOIN contact_insert_if_absent AS c USING (first_name, last_name, date_of_birth)
WHERE request_id IN (SELECT request_id FROM contact_insert_result WHERE status = 'duplicate')
QUALIFY row_number() OVER (PARTITION BY c.contact_id ORDER BY r.created_at DESC, request_id DESC) = 1
    AND r.allow_phone != c.allow_phone
