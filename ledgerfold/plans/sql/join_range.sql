-- uses: amount_tiers
SELECT bid_id, bid_limit, tier_low AS low_amount, tier_high AS high_amount, increment AS bid_increment
FROM bids
LEFT JOIN amount_tiers ON amount = bid_limit
