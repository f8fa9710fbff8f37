-- uses: resolved
SELECT bid_id, auction_id, bidder_id, bid_time, bid_limit, prev_leader_id, prev_limit, increment, leader_id, price
FROM resolved
WHERE outcome = 'invalid'
