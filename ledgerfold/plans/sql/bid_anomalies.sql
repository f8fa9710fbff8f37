-- uses: recorded
SELECT
    bid_id,
    unnest(list_distinct([
        IF(outcome = 'open' AND bid_limit < starting_bid, 'opened_below_start', NULL),
        IF(outcome = 'takeover' AND price > bid_limit, 'price_above_limit', NULL),
        IF(outcome IN ('takeover', 'near_tie', 'raise') AND bidder_id = prev_leader_id, 'bid_against_self', NULL),
        IF(outcome = 'invalid' AND bid_limit > prev_limit, 'higher_but_invalid', NULL)
    ])) AS flag,
    auction_id, bidder_id, bid_limit, price
FROM recorded
