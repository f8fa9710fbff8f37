SELECT *, NULL::DECIMAL(19, 4) AS price, NULL::BIGINT AS leader_id FROM auctions
