SELECT *, row_number() OVER (ORDER BY bid_time, bid_id) AS bid_no FROM (SELECT DISTINCT bid_id, bid_time FROM bids)
