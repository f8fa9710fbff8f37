SELECT * REPLACE (left(rating, 1) AS rating) FROM bidders
