-- uses: booked_bids
SELECT call_id, bid_id, auction_id, bid_limit, outcome, leader_id, price, history_id
FROM booked_bids
WHERE queue = 'time' AND call_id IS NOT NULL
