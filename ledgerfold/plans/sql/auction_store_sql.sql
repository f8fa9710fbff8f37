-- uses: procedure_walk
WITH states AS (
    SELECT
        auction_id, a.starting_bid, arg_max(price, turn) AS price, arg_max(leader_id, turn) AS leader_id,
        arg_max(leader_limit, turn) AS leader_limit,
        max(bid_limit) FILTER (outcome IN ('open', 'takeover', 'near_tie', 'raise')) AS high_bid
    FROM auctions AS a
    LEFT JOIN (FROM procedure_walk WHERE queue = 'time') USING (auction_id)
    GROUP BY ALL
),
stepped AS (
    SELECT states.*, IF(count(low_amount) = 1, min(bid_increment), NULL) AS increment
    FROM states
    LEFT JOIN bid_tiers ON price BETWEEN low_amount AND high_amount
    GROUP BY ALL
)
SELECT
    *, try_cast(price + increment AS DECIMAL(19, 4)) AS next_bid,
    coalesce(next_bid > price, false) AS is_valid, coalesce(next_bid > high_bid, false) AS is_high
FROM stepped
