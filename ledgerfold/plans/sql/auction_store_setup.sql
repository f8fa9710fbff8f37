-- uses: check_length
SELECT table_name, size - rejected AS loaded_rows, rejected AS rejected_rows
FROM (
    SELECT t.*, (SELECT count(DISTINCT row_id) FROM check_length AS c WHERE c.table_name = t.table_name) AS rejected
    FROM (
        SELECT 'bid_tiers' AS table_name, count(*) AS size FROM bid_tiers
        UNION ALL SELECT 'auctions', count(*) FROM auctions
        UNION ALL SELECT 'bidders', count(*) FROM bidders
        UNION ALL SELECT 'bid_log', 0
        UNION ALL SELECT 'bid_history', 0
    ) AS t
)
