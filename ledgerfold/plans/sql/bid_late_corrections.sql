-- uses: stream_bids, resolved
SELECT
    bid_id, r.auction_id, b.is_late,
    b.outcome AS booked_outcome, b.leader_id AS booked_leader_id, b.price AS booked_price,
    r.outcome, r.leader_id, r.price
FROM (
    SELECT *, max(bid_time) OVER (PARTITION BY auction_id ORDER BY bid_id) > bid_time AS is_late FROM stream_bids
) AS b
JOIN resolved AS r USING (bid_id)
WHERE b.outcome != r.outcome OR b.leader_id IS DISTINCT FROM r.leader_id OR b.price IS DISTINCT FROM r.price
