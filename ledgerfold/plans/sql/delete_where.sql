SELECT * FROM bids WHERE bid_limit > 0 OR bid_limit IS NULL
