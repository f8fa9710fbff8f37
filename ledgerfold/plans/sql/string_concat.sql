SELECT bidder_id, bidder_name || ': ' || phone AS phone_line FROM bidders
