-- uses: recorded
SELECT
    auction_id,
    spell_no,
    arg_min(bidder_id, turn) AS leader_id,
    min(bid_time) AS led_from,
    lead(min(bid_time)) OVER (PARTITION BY auction_id ORDER BY spell_no) AS led_to,
    arg_min(price, turn) AS first_price,
    arg_max(price, turn) AS last_price,
    count(*) AS bid_count
FROM (
    SELECT *, count(*) FILTER (outcome = 'open' OR is_handover) OVER (PARTITION BY auction_id ORDER BY turn) AS spell_no
    FROM recorded
)
GROUP BY auction_id, spell_no
