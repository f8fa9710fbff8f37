-- uses: resolved
SELECT bid_id, auction_id, bidder_id, bid_time, bid_limit
FROM resolved
WHERE outcome IN ('open', 'takeover', 'near_tie', 'raise', 'rolled_back')
