SELECT
    contact_id,
    first_value(contact_id) OVER (twins ORDER BY created_at, contact_id) AS survivor_id,
    count(*) OVER twins AS group_size
FROM contacts
WINDOW twins AS (
    PARTITION BY
        lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), date_of_birth,
        IF(date_of_birth IS NULL, contact_id, 0)
)
