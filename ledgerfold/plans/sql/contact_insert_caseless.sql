-- uses: typed_requests
WITH inserted AS (
    SELECT
        *, (SELECT coalesce(max(contact_id), 0) FROM contacts) + row_number() OVER (ORDER BY request_id) AS contact_id
    FROM typed_requests AS r
    WHERE fault IS NULL AND NOT EXISTS (
        FROM (SELECT * FROM contacts UNION ALL BY NAME SELECT * FROM typed_requests WHERE fault IS NULL) AS e
        WHERE lower(rtrim(e.first_name, ' ')) = lower(rtrim(r.first_name, ' '))
            AND lower(rtrim(e.last_name, ' ')) = lower(rtrim(r.last_name, ' '))
            AND e.date_of_birth = r.date_of_birth
            AND (e.request_id IS NULL OR e.request_id < r.request_id)
    )
)
SELECT
    request_id, coalesce(r.fault, IF(contact_id IS NULL, 'duplicate', 'inserted')) AS status,
    contact_id, i.first_name, i.last_name
FROM typed_requests AS r
LEFT JOIN inserted AS i USING (request_id)
