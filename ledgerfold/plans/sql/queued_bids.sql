-- The distinct bids in four queues. 'arrival' has them by id. The others have them by time, with the calls after them:
-- by time in 'time', by arrival in 'live', and in 'store' by time and without auctions and bidders that are too wide.
-- uses: bid_submit, amount_tiers, check_length
WITH listed AS (
    SELECT DISTINCT unnest(['time', 'arrival', 'live', 'store']) AS queue, NULL::BIGINT AS call_id, * FROM bids
    UNION ALL BY NAME
    SELECT unnest(['time', 'live', 'store']) AS queue, * FROM bid_submit
),
unloaded AS (SELECT DISTINCT 'store' AS lacking, table_name, row_id FROM check_length)
SELECT
    b.*,
    a.starting_bid,
    own.increment AS own_increment,
    opening.increment AS start_increment,
    row_number() OVER (
        PARTITION BY queue, b.auction_id
        ORDER BY call_id IS NOT NULL, IF(queue = 'live', call_id, 0), IF(queue = 'arrival', NULL, bid_time), bid_id
    ) AS turn,
    CASE
        WHEN b.auction_id IS NULL OR b.bidder_id IS NULL OR b.bid_limit IS NULL THEN 'missing_value'
        WHEN a.auction_id IS NULL OR (queue, 'auctions', b.auction_id) IN (FROM unloaded) THEN 'unknown_auction'
        WHEN u.bidder_id IS NULL OR (queue, 'bidders', b.bidder_id) IN (FROM unloaded) THEN 'unknown_bidder'
    END AS fault
FROM listed AS b
LEFT JOIN auctions AS a ON a.auction_id = b.auction_id
LEFT JOIN bidders AS u ON u.bidder_id = b.bidder_id
LEFT JOIN amount_tiers AS own ON own.amount = b.bid_limit
LEFT JOIN amount_tiers AS opening ON opening.amount = a.starting_bid
