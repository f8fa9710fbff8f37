SELECT
    auction_id, bidder_id, count(DISTINCT bid_id) AS bid_count, max(bid_limit) AS top_limit,
    min(bid_time) AS first_time, max(bid_time) AS last_time
FROM bids
JOIN auctions USING (auction_id)
JOIN bidders USING (bidder_id)
WHERE bid_limit IS NOT NULL
GROUP BY ALL
