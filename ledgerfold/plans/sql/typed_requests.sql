-- The distinct requests with names cut to fit, the birth date read, and what is wrong with them.
SELECT
    request_id, left(first_name, 40) AS first_name, left(last_name, 40) AS last_name, date_of_birth,
    allow_phone != 0 AS allow_phone, requested_at AS created_at,
    CASE
        WHEN first_name IS NULL OR last_name IS NULL OR allow_phone IS NULL THEN 'missing_value'
        WHEN birth_date_text IS NOT NULL AND date_of_birth IS NULL THEN 'bad_date'
    END AS fault
FROM (
    SELECT DISTINCT
        *,
        CASE
            WHEN regexp_full_match(birth_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birth_date_text >= '0001'
                THEN try_cast(birth_date_text AS DATE)
        END AS date_of_birth
    FROM contact_requests
)
