-- uses: trigger_walk
SELECT bid_id, auction_id, bidder_id, bid_time, bid_limit, outcome, increment, leader_id, price
FROM trigger_walk
WHERE queue = 'arrival'
