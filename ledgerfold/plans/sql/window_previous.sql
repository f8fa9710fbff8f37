SELECT *, IF(auction_id IS NULL, NULL, lag(bid_limit) OVER in_order) AS previous_limit
FROM (SELECT DISTINCT bid_id, auction_id, bid_time, bid_limit FROM bids)
WINDOW in_order AS (PARTITION BY auction_id ORDER BY bid_time, bid_id)
