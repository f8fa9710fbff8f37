SELECT * FROM bid_calls WHERE auction_id IN (SELECT auction_id FROM auctions)
