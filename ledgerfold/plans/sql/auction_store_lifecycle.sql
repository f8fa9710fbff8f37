-- uses: booked_bids, check_length
SELECT
    auction_id, arg_max(price, turn) AS price, arg_max(leader_id, turn) AS leader_id,
    count(history_id) AS history_rows, max(history_id) AS last_history_id,
    count(*) FILTER (in_log) AS log_rows, max(bid_id) FILTER (in_log) AS last_bid_id
FROM auctions
LEFT JOIN (FROM booked_bids WHERE queue = 'store') USING (auction_id)
WHERE auction_id NOT IN (SELECT row_id FROM check_length WHERE table_name = 'auctions')
GROUP BY auction_id
