-- uses: resolved, resolved_by_trigger
SELECT
    auction_id,
    arg_max(price, turn) AS procedure_price,
    arg_max(leader_id, turn) AS procedure_leader_id,
    arg_max(other_price, turn) AS trigger_price,
    arg_max(other_leader_id, turn) AS trigger_leader_id,
    count(*) FILTER (differs) AS differing_bids,
    arg_min(bid_id, turn) FILTER (differs) AS first_differing_bid_id
FROM (
    SELECT
        p.*, t.price AS other_price, t.leader_id AS other_leader_id,
        p.outcome != t.outcome OR p.price IS DISTINCT FROM t.price
            OR p.leader_id IS DISTINCT FROM t.leader_id AS differs
    FROM resolved AS p
    JOIN resolved_by_trigger AS t USING (bid_id)
)
GROUP BY auction_id
HAVING bool_or(outcome = 'open')
