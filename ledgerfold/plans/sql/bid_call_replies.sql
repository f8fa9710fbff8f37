-- uses: booked_bids
SELECT call_id, bid_id, auction_id, bidder_id, outcome, history_id, in_log, message
FROM booked_bids
WHERE queue = 'time' AND call_id IS NOT NULL
