SELECT bid_id, auction_id, bid_limit, title, starting_bid FROM bids JOIN auctions USING (auction_id)
