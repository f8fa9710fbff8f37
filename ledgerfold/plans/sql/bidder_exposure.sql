-- uses: recorded, final_states
SELECT
    u.bidder_id,
    u.rating,
    (SELECT count(DISTINCT auction_id) FROM recorded AS r WHERE r.bidder_id = u.bidder_id) AS auctions_entered,
    count(s.auction_id) AS auctions_led,
    coalesce(sum(s.price), 0) AS total_price,
    coalesce(sum(s.leader_limit), 0) AS total_limit
FROM bidders AS u
LEFT JOIN final_states AS s ON s.leader_id = u.bidder_id
GROUP BY u.bidder_id, u.rating
