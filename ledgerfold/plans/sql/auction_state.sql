-- uses: resolved
SELECT a.auction_id, a.title, a.starting_bid, r.price, r.leader_id
FROM auctions AS a
LEFT JOIN (FROM resolved QUALIFY turn = max(turn) OVER (PARTITION BY auction_id)) AS r USING (auction_id)
