-- Every queue's bids and calls with what they leave in the history and the log, and their replies.
-- uses: procedure_walk
SELECT
    *,
    IF(is_recorded, row_number() OVER in_order, NULL) AS history_id,
    outcome IN ('open', 'takeover', 'near_tie', 'raise', 'rolled_back') AS in_log,
    CASE
        WHEN outcome IN ('open', 'takeover')
            THEN 'Congratulations! Your bid of ' || round(bid_limit, 2) || ' is currently effective at '
                || round(IF(outcome = 'open', starting_bid, prev_limit), 2) || ' the high bid.'
        WHEN outcome IN ('near_tie', 'raise') THEN 'your bid of ' || round(bid_limit, 2) || ' has been outbid'
        WHEN outcome = 'invalid' THEN 'Sorry your bid is not valid'
        WHEN outcome = 'unknown_auction' THEN 'Error: invalid auction id'
    END AS message
FROM (SELECT *, outcome IN ('open', 'takeover', 'near_tie', 'raise', 'invalid') AS is_recorded FROM procedure_walk)
WINDOW in_order AS (
    PARTITION BY queue, is_recorded ORDER BY call_id IS NOT NULL, IF(queue = 'live', call_id, 0), bid_time, bid_id
)
