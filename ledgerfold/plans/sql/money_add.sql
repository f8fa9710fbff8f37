-- uses: amount_tiers
SELECT bid_id, bid_limit, increment, try_cast(bid_limit + increment AS DECIMAL(19, 4)) AS overtaken_at
FROM bids
LEFT JOIN amount_tiers ON amount = bid_limit
