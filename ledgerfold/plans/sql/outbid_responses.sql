-- uses: recorded, final_states
SELECT
    t.bid_id, t.auction_id, t.prev_leader_id AS outbid_id, r.bid_id AS response_bid_id, r.outcome AS response_outcome,
    epoch_us(r.bid_time) - epoch_us(t.bid_time) AS delay_micros,
    s.leader_id = t.prev_leader_id AS leads_at_end
FROM (FROM recorded WHERE is_handover) AS t
ASOF LEFT JOIN recorded AS r ON r.auction_id = t.auction_id AND r.bidder_id = t.prev_leader_id AND t.turn < r.turn
JOIN final_states AS s ON s.auction_id = t.auction_id
