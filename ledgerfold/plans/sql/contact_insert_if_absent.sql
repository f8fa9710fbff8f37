-- uses: stream_contacts
SELECT *, false AS is_new FROM contacts
UNION ALL
SELECT * EXCLUDE (request_id), true FROM stream_contacts
