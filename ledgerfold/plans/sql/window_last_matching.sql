-- uses: recorded
SELECT b.bid_id, b.auction_id, b.bid_time, b.bid_limit, b.outcome, v.bid_limit AS last_valid_limit
FROM recorded AS b
ASOF LEFT JOIN (FROM recorded WHERE outcome != 'invalid') AS v ON v.auction_id = b.auction_id AND b.turn > v.turn
