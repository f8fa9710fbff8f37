-- uses: booked_bids
SELECT bid_id, bidder_id, outcome, message FROM booked_bids WHERE queue = 'time' AND call_id IS NULL
