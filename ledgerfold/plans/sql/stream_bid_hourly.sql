SELECT
    auction_id, date_trunc('hour', bid_time) AS hour_start,
    count(DISTINCT bid_id) AS bid_count, max(bid_limit) AS top_limit
FROM bids
WHERE bid_limit IS NOT NULL AND auction_id IN (SELECT auction_id FROM auctions)
GROUP BY ALL
