-- uses: recorded
SELECT
    month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY bidder_count DESC, bid_count DESC, auction_id)::INT AS place,
    auction_id, title, bidder_count, bid_count, price
FROM (
    SELECT
        date_trunc('month', bid_time)::DATE AS month_start, auction_id,
        count(DISTINCT bidder_id) AS bidder_count, count(*) AS bid_count, arg_max(price, turn) AS price
    FROM recorded
    WHERE outcome != 'invalid'
    GROUP BY ALL
)
JOIN auctions USING (auction_id)
QUALIFY place <= 10
