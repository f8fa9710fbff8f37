-- uses: resolved
SELECT bid_id, auction_id, bidder_id, bid_time, bid_limit, outcome, increment, leader_id, leader_limit, price
FROM resolved
