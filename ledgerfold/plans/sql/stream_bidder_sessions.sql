WITH marked AS (
    SELECT *, IF(bid_time <= lag(bid_time) OVER w + INTERVAL 30 MINUTE, 0, 1) AS begins
    FROM (SELECT DISTINCT * FROM bids WHERE bidder_id IS NOT NULL)
    WINDOW w AS (PARTITION BY bidder_id ORDER BY bid_time, bid_id)
)
SELECT
    bidder_id, min(bid_time) AS session_start, max(bid_time) AS session_end,
    count(*) AS bid_count, count(DISTINCT auction_id) AS auction_count
FROM (SELECT *, sum(begins) OVER (PARTITION BY bidder_id ORDER BY bid_time, bid_id) AS session_no FROM marked)
GROUP BY bidder_id, session_no
