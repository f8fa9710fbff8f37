-- uses: stream_bids
SELECT
    a.auction_id, arg_max(price, bid_id) AS price, arg_max(leader_id, bid_id) AS leader_id,
    count(bid_id) AS bid_count, max(bid_id) AS last_bid_id
FROM auctions AS a
LEFT JOIN stream_bids AS b
    ON b.auction_id = a.auction_id AND outcome IN ('open', 'takeover', 'near_tie', 'raise', 'invalid')
GROUP BY a.auction_id
