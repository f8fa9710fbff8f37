-- uses: amount_tiers
SELECT DISTINCT bid_id, bid_limit, own.tier_low, own.increment, starting_bid, opening.increment AS start_increment
FROM bids
LEFT JOIN auctions USING (auction_id)
LEFT JOIN amount_tiers AS own ON own.amount = bid_limit
LEFT JOIN amount_tiers AS opening ON opening.amount = starting_bid
