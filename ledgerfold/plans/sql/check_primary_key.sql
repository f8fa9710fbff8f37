SELECT table_name, key_id, key_time, IF(key_id IS NULL, 'null_key', 'duplicate') AS problem, row_count, distinct_rows
FROM (
    SELECT
        'bids' AS table_name, bid_id AS key_id, NULL::TIMESTAMP AS key_time,
        count(*) AS row_count, count(DISTINCT b) AS distinct_rows
    FROM bids AS b
    GROUP BY bid_id
    UNION ALL
    SELECT 'fillups', fillup_id, NULL, count(*), count(DISTINCT f) FROM fillups AS f GROUP BY fillup_id
    UNION ALL
    SELECT 'employee_changes', employee_id, edited_time, count(*), count(DISTINCT c)
    FROM employee_changes AS c
    GROUP BY employee_id, edited_time
)
WHERE row_count > 1 OR key_id IS NULL
