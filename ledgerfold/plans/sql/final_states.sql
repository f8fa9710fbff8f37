-- uses: recorded
SELECT auction_id, price, leader_id, leader_limit FROM recorded QUALIFY turn = max(turn) OVER (PARTITION BY auction_id)
