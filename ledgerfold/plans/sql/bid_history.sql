-- uses: resolved
SELECT
    row_number() OVER (ORDER BY bid_time, bid_id) AS history_id,
    bid_id, auction_id, bid_time, prev_leader_id, prev_limit, bidder_id, bid_limit, increment, leader_id, price,
    IF(outcome = 'invalid', 'Invalid', 'Valid') AS comment
FROM resolved
WHERE outcome IN ('open', 'takeover', 'near_tie', 'raise', 'invalid')
