SELECT
    lower(trim(first_name, ' ')) AS first_name,
    lower(trim(last_name, ' ')) AS last_name,
    count(*) FILTER (date_of_birth IS NULL) AS undated_contacts,
    count(date_of_birth) AS dated_contacts,
    CASE
        WHEN count(DISTINCT date_of_birth) = 1
            THEN first(contact_id ORDER BY created_at, contact_id) FILTER (date_of_birth IS NOT NULL)
    END AS likely_contact_id
FROM contacts
GROUP BY 1, 2
HAVING undated_contacts > 0 AND count(*) > 1
