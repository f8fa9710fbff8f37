-- uses: auction_bidder_pairs
SELECT auction_id, title, starting_bid, count(DISTINCT bid_id) AS failed_bids
FROM auctions
LEFT JOIN bids USING (auction_id)
WHERE auction_id NOT IN (SELECT auction_id FROM auction_bidder_pairs)
GROUP BY ALL
