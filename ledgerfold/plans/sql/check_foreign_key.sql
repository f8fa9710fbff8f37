SELECT *
FROM (
    SELECT 'bids' AS table_name, bid_id AS row_id, 'auction_id' AS column_name, auction_id AS missing_id
    FROM bids ANTI JOIN auctions USING (auction_id)
    UNION SELECT 'bids', bid_id, 'bidder_id', bidder_id FROM bids ANTI JOIN bidders USING (bidder_id)
    UNION SELECT 'bid_calls', call_id, 'auction_id', auction_id FROM bid_calls ANTI JOIN auctions USING (auction_id)
    UNION SELECT 'bid_calls', call_id, 'bidder_id', bidder_id FROM bid_calls ANTI JOIN bidders USING (bidder_id)
    UNION SELECT 'fillups', entry_id, 'car_id', car_id FROM fillups ANTI JOIN cars USING (car_id)
    UNION SELECT 'fillups', entry_id, 'grade_id', grade_id FROM fillups ANTI JOIN fuel_grades USING (grade_id)
)
WHERE missing_id IS NOT NULL
