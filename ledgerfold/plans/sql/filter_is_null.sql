SELECT * FROM contacts WHERE date_of_birth IS NULL
