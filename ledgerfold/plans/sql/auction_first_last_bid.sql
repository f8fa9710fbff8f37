SELECT
    auction_id,
    first(bid_id ORDER BY bid_time, bid_id) AS first_bid_id,
    min(bid_time) AS first_time,
    first(bid_limit ORDER BY bid_time, bid_id) AS first_limit,
    last(bid_id ORDER BY bid_time, bid_id) AS last_bid_id,
    max(bid_time) AS last_time,
    last(bid_limit ORDER BY bid_time, bid_id) AS last_limit,
    count(DISTINCT bid_id) AS bid_count
FROM bids
WHERE auction_id IS NOT NULL
GROUP BY auction_id
