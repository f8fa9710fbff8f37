-- uses: resolved, fillup_load, judged_changes, contact_insert_result
SELECT feed, status, count(*) AS row_count, (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_rows
FROM (
    SELECT feed, IF(row_number() OVER (PARTITION BY feed, id) = 1, verdict, 'repeated') AS status
    FROM (
        SELECT 'bids', bid_id, outcome FROM bids JOIN resolved USING (bid_id)
        UNION ALL
        SELECT 'fillups', entry_id, status FROM fillup_load
        UNION ALL
        SELECT 'employee_changes', change_id, coalesce(reason, 'applied')
        FROM employee_changes JOIN judged_changes USING (change_id) WHERE queue = 'time'
        UNION ALL
        SELECT 'contact_requests', request_id, status
        FROM contact_requests JOIN contact_insert_result USING (request_id)
    ) AS raw (feed, id, verdict)
)
GROUP BY feed, status
