-- uses: resolved
SELECT bid_id, auction_id, bidder_id, bid_time, bid_limit, outcome AS reason
FROM resolved
WHERE outcome IN ('missing_value', 'unknown_auction', 'unknown_bidder', 'rolled_back')
