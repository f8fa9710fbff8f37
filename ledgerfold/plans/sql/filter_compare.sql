SELECT * FROM bids WHERE bid_limit >= 100.00 AND bid_limit <= 249.99
