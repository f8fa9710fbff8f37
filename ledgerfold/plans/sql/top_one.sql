SELECT DISTINCT ON (bidder_id) * FROM bids WHERE bidder_id IS NOT NULL ORDER BY bid_time DESC, bid_id DESC
