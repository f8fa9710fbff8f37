-- uses: recorded
WITH days AS (
    SELECT
        auction_id, bid_time::DATE AS day, count(*) AS bids,
        arg_max(price, turn) AS price, arg_max(leader_id, turn) AS leader_id
    FROM recorded
    GROUP BY ALL
),
calendar AS (
    SELECT auction_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS bid_date
    FROM days
    GROUP BY auction_id
)
SELECT c.auction_id, bid_date, price, leader_id, IF(day = bid_date, bids, 0) AS bid_count
FROM calendar AS c
ASOF JOIN days AS d ON d.auction_id = c.auction_id AND c.bid_date >= d.day
