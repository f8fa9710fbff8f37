-- uses: bid_history_trigger
SELECT *, greatest(first_limit, last_valid_limit) AS limit_to_beat
FROM (
    SELECT
        bid_id, auction_id, bid_limit,
        first_value(bid_limit) OVER earlier AS first_limit,
        last_value(bid_limit) OVER earlier AS previous_limit,
        last_value(IF(comment = 'Valid', bid_limit, NULL) IGNORE NULLS) OVER earlier AS last_valid_limit,
        last_value(IF(comment = 'Valid', bid_id, NULL) IGNORE NULLS) OVER earlier AS last_valid_bid_id
    FROM bid_history_trigger
    WINDOW earlier AS (PARTITION BY auction_id ORDER BY history_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
