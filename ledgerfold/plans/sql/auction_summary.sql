-- uses: resolved, final_states
SELECT
    a.auction_id,
    count(*) FILTER (outcome = 'takeover') AS takeovers,
    count(*) FILTER (outcome = 'near_tie') AS near_ties,
    count(*) FILTER (outcome = 'raise') AS raises,
    count(*) FILTER (outcome = 'invalid') AS invalids,
    count(*) FILTER (outcome IN ('missing_value', 'unknown_bidder', 'rolled_back')) AS rejects,
    count(DISTINCT bidder_id) FILTER (outcome IN ('open', 'takeover', 'near_tie', 'raise', 'invalid')) AS bidder_count,
    count(*) FILTER (outcome = 'takeover' AND bidder_id != prev_leader_id) AS lead_changes,
    s.price,
    (s.price - a.starting_bid)::DECIMAL(38, 4) AS rise
FROM auctions AS a
LEFT JOIN resolved USING (auction_id)
LEFT JOIN final_states AS s USING (auction_id)
GROUP BY a.auction_id, a.starting_bid, s.price
