-- uses: bid_submit
WITH loads AS (
    SELECT bid_id, auction_id, bidder_id, bid_limit, 1 AS load_no, count(*) AS copies FROM bids GROUP BY ALL
    UNION ALL
    SELECT bid_id, auction_id, bidder_id, bid_limit, 2, 1 FROM bid_submit
)
SELECT
    bid_id,
    load_no,
    CASE
        WHEN l.auction_id IS NULL OR l.bidder_id IS NULL OR bid_limit IS NULL THEN 'missing_value'
        WHEN load_no = 2 AND a.auction_id IS NULL THEN 'unknown_auction'
        WHEN load_no = 2 AND u.bidder_id IS NULL THEN 'unknown_bidder'
        ELSE 'accepted'
    END AS status,
    IF(status = 'accepted', copies - 1, 0) AS refused_copies,
    status = 'accepted' AND (a.auction_id IS NULL OR u.bidder_id IS NULL) AS is_orphan
FROM loads AS l
LEFT JOIN auctions AS a ON a.auction_id = l.auction_id
LEFT JOIN bidders AS u ON u.bidder_id = l.bidder_id
