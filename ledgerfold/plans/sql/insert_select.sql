SELECT * FROM bidders
UNION ALL BY NAME
SELECT DISTINCT bidder_id FROM bids ANTI JOIN bidders USING (bidder_id) WHERE bidder_id IS NOT NULL
