-- Every amount in use, with the number of tiers that contain it and the tier if there is just one.
-- uses: bid_submit
SELECT
    amount,
    count(low_amount) AS tier_count,
    IF(count(low_amount) = 1, min(low_amount), NULL) AS tier_low,
    IF(count(low_amount) = 1, min(high_amount), NULL) AS tier_high,
    IF(count(low_amount) = 1, min(bid_increment), NULL) AS increment
FROM (
    SELECT bid_limit AS amount FROM bids
    UNION SELECT bid_limit FROM bid_submit
    UNION SELECT starting_bid FROM auctions
)
LEFT JOIN bid_tiers ON amount BETWEEN low_amount AND high_amount
GROUP BY amount
