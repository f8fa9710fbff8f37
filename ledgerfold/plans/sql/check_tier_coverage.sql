-- uses: amount_tiers
SELECT
    origin, amount, tier_count, uses,
    CASE
        WHEN tier_count > 1 THEN 'overlap'
        WHEN NOT EXISTS (FROM bid_tiers WHERE low_amount <= amount) THEN 'below'
        WHEN NOT EXISTS (FROM bid_tiers WHERE high_amount >= amount) THEN 'above'
        ELSE 'gap'
    END AS problem
FROM (
    SELECT 'bid_limit' AS origin, bid_limit AS amount, count(DISTINCT bid_id) AS uses FROM bids GROUP BY bid_limit
    UNION ALL
    SELECT 'starting_bid', starting_bid, count(*) FROM auctions GROUP BY starting_bid
)
JOIN amount_tiers USING (amount)
WHERE tier_count != 1
