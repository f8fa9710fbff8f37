SELECT contact_id, new_id, new_id != contact_id AND new_id IN (SELECT contact_id FROM contacts) AS collides
FROM (SELECT contact_id, row_number() OVER (ORDER BY created_at, contact_id) AS new_id FROM contacts)
