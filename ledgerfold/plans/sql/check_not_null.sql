SELECT table_name, row_id, column_name, count(*) AS copies
FROM (
    SELECT
        'bids' AS table_name, bid_id AS row_id, unnest(['auction_id', 'bidder_id', 'bid_limit']) AS column_name,
        unnest([auction_id IS NULL, bidder_id IS NULL, bid_limit IS NULL]) AS is_missing
    FROM bids
    UNION ALL
    SELECT
        'bid_calls', call_id, unnest(['auction_id', 'bidder_id', 'amount_text']),
        unnest([auction_id IS NULL, bidder_id IS NULL, amount_text IS NULL])
    FROM bid_calls
    UNION ALL
    SELECT
        'fillups', entry_id, unnest(['fillup_id', 'car_id', 'grade_id']),
        unnest([fillup_id IS NULL, car_id IS NULL, grade_id IS NULL])
    FROM fillups
    UNION ALL
    SELECT 'employee_changes', change_id, unnest(['op', 'employee_id']), unnest([op IS NULL, employee_id IS NULL])
    FROM employee_changes
    UNION ALL
    SELECT
        'contact_requests', request_id, unnest(['first_name', 'last_name', 'allow_phone']),
        unnest([first_name IS NULL, last_name IS NULL, allow_phone IS NULL])
    FROM contact_requests
)
WHERE is_missing
GROUP BY ALL
