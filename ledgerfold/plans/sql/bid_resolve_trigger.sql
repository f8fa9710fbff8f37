-- uses: resolved_by_trigger
SELECT bid_id, auction_id, bidder_id, bid_time, bid_limit, outcome, increment, leader_id, price FROM resolved_by_trigger
