-- uses: bid_submit, amount_tiers, recorded, final_states
SELECT
    call_id, c.bid_limit AS amount, a.starting_bid, s.price, s.leader_id, s.leader_limit, h.high_bid, t.increment,
    coalesce(c.bid_limit > s.price, false) AS is_valid,
    coalesce(c.bid_limit > h.high_bid, false) AS is_high
FROM bid_submit AS c
LEFT JOIN auctions AS a USING (auction_id)
LEFT JOIN final_states AS s USING (auction_id)
LEFT JOIN (SELECT auction_id, max(bid_limit) AS high_bid FROM recorded WHERE outcome != 'invalid' GROUP BY ALL) AS h
    USING (auction_id)
LEFT JOIN amount_tiers AS t ON t.amount = c.bid_limit
