SELECT DISTINCT table_name, row_id, column_name, length(rtrim(text, ' '))::INT AS width, max_width
FROM (
    SELECT 'auctions', auction_id, 'description', description, 8000 FROM auctions
    UNION ALL SELECT 'auctions', auction_id, 'title', title, 200 FROM auctions
    UNION ALL SELECT 'bidders', bidder_id, 'bidder_name', bidder_name, 80 FROM bidders
    UNION ALL SELECT 'bidders', bidder_id, 'phone', phone, 15 FROM bidders
    UNION ALL SELECT 'bidders', bidder_id, 'rating', rating, 1 FROM bidders
    UNION ALL SELECT 'cars', car_id, 'car_type', car_type, 40 FROM cars
    UNION ALL SELECT 'fuel_grades', grade_id, 'grade_name', grade_name, 40 FROM fuel_grades
    UNION ALL SELECT 'employees', employee_id, 'employee_name', employee_name, 20 FROM employees
    UNION ALL SELECT 'employee_changes', change_id, 'employee_name', employee_name, 20 FROM employee_changes
    UNION ALL SELECT 'employee_changes', change_id, 'edited_by', edited_by, 20 FROM employee_changes
    UNION ALL SELECT 'contacts', contact_id, 'first_name', first_name, 40 FROM contacts
    UNION ALL SELECT 'contacts', contact_id, 'last_name', last_name, 40 FROM contacts
    UNION ALL SELECT 'contact_requests', request_id, 'first_name', first_name, 40 FROM contact_requests
    UNION ALL SELECT 'contact_requests', request_id, 'last_name', last_name, 40 FROM contact_requests
) AS texts (table_name, row_id, column_name, text, max_width)
WHERE width > max_width
