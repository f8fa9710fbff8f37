SELECT 'bids' AS feed, count(*) AS row_count FROM bids
UNION ALL SELECT 'bid_calls', count(*) FROM bid_calls
UNION ALL SELECT 'fillups', count(*) FROM fillups
UNION ALL SELECT 'employee_changes', count(*) FROM employee_changes
UNION ALL SELECT 'contact_requests', count(*) FROM contact_requests
