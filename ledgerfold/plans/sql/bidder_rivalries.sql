-- uses: recorded
SELECT
    least(bidder_id, prev_leader_id) AS bidder_a,
    greatest(bidder_id, prev_leader_id) AS bidder_b,
    count(DISTINCT auction_id) AS auction_count,
    count(*) FILTER (bidder_id < prev_leader_id) AS a_over_b,
    count(*) FILTER (bidder_id > prev_leader_id) AS b_over_a
FROM recorded
WHERE is_handover
GROUP BY bidder_a, bidder_b
HAVING auction_count >= 2
