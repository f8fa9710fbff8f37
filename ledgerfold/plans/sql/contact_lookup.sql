-- uses: typed_requests
SELECT
    request_id,
    count(contact_id) AS last_name_matches,
    count(*) FILTER (c.first_name = r.first_name) AS name_matches,
    count(*) FILTER (c.first_name = r.first_name AND c.date_of_birth = r.date_of_birth) AS full_matches,
    min(contact_id) FILTER (c.first_name = r.first_name AND c.date_of_birth = r.date_of_birth) AS contact_id
FROM typed_requests AS r
LEFT JOIN contacts AS c USING (last_name)
GROUP BY request_id
