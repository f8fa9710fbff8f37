-- uses: resolved, final_states, amount_tiers
SELECT
    s.auction_id, s.leader_id, s.leader_limit, count(bid_id) AS refused_bids,
    count(DISTINCT bidder_id) AS refused_bidders, min(bid_time) AS first_refused_at, max(bid_limit) AS top_refused_limit
FROM final_states AS s
JOIN amount_tiers AS t ON t.amount = s.leader_limit AND t.increment IS NULL
LEFT JOIN resolved AS r ON r.auction_id = s.auction_id AND outcome = 'rolled_back' AND bid_limit > s.leader_limit
GROUP BY ALL
