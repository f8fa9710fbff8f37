SELECT auction_id, bid_limit FROM bids GROUP BY auction_id, bid_limit
