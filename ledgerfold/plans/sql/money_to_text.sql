SELECT bid_id, round(bid_limit, 2)::VARCHAR AS limit_text FROM bids
