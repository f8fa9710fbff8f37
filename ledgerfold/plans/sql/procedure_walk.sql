-- Every queue of bids, taken one bid at a time under the procedure rules.
-- uses: queued_bids
WITH RECURSIVE walk AS (
    SELECT DISTINCT
        queue, auction_id, 0::BIGINT AS turn, NULL::VARCHAR AS outcome, NULL::DECIMAL(19, 4) AS increment,
        NULL::BIGINT AS prev_leader_id, NULL::DECIMAL(19, 4) AS prev_limit, NULL::DECIMAL(19, 4) AS prev_price,
        NULL::BIGINT AS leader_id, NULL::DECIMAL(19, 4) AS price,
        NULL::DECIMAL(19, 4) AS leader_limit, NULL::DECIMAL(19, 4) AS leader_increment
    FROM queued_bids
    WHERE starting_bid IS NOT NULL
    UNION ALL
    SELECT
        queue, auction_id, turn + 1, result,
        CASE
            WHEN result = 'open' THEN start_increment
            WHEN result = 'takeover' THEN leader_increment
            WHEN result IN ('near_tie', 'raise', 'invalid') THEN own_increment
        END,
        leader_id, leader_limit, price,
        IF(result IN ('open', 'takeover'), bidder_id, leader_id),
        IF(result = 'rolled_back', price, new_price)::DECIMAL(19, 4),
        IF(result IN ('open', 'takeover'), bid_limit, leader_limit),
        IF(result IN ('open', 'takeover'), own_increment, leader_increment)
    FROM (
        SELECT
            s.*, b.bidder_id, b.bid_limit, b.own_increment, b.start_increment,
            CASE
                WHEN b.fault IS NOT NULL THEN b.fault
                WHEN s.leader_id IS NULL THEN 'open'
                WHEN b.bid_limit <= s.price THEN 'invalid'
                WHEN b.bid_limit > s.leader_limit THEN 'takeover'
                WHEN b.bid_limit + b.own_increment > s.leader_limit THEN 'near_tie'
                ELSE 'raise'
            END AS branch,
            CASE branch
                WHEN 'open' THEN b.starting_bid
                WHEN 'takeover' THEN s.leader_limit + s.leader_increment
                WHEN 'near_tie' THEN b.bid_limit
                WHEN 'raise' THEN b.bid_limit + b.own_increment
                ELSE s.price
            END AS new_price,
            IF(b.fault IS NULL AND (new_price IS NULL OR abs(new_price) >= 1000000000000000), 'rolled_back', branch)
                AS result
        FROM walk AS s
        JOIN queued_bids AS b ON b.queue = s.queue AND b.auction_id = s.auction_id AND b.turn = s.turn + 1
    )
)
SELECT
    b.queue, b.call_id, b.bid_id, b.auction_id, b.bidder_id, b.bid_time, b.bid_limit, b.starting_bid, b.turn,
    coalesce(w.outcome, b.fault) AS outcome,
    w.increment, w.prev_leader_id, w.prev_limit, w.prev_price, w.leader_id, w.leader_limit, w.price
FROM queued_bids AS b
LEFT JOIN walk AS w USING (queue, auction_id, turn)
