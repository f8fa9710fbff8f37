SELECT
    call_id,
    (SELECT coalesce(max(bid_id), 0) FROM bids) + row_number() OVER (ORDER BY call_id) AS bid_id,
    auction_id,
    bidder_id,
    called_at AS bid_time,
    CASE
        WHEN regexp_full_match(trim(amount_text, ' '), '-?[0-9]{1,14}(\.[0-9]+)?')
            THEN round(regexp_extract(amount_text, '-?[0-9]+(\.[0-9]{1,20})?')::DECIMAL(38, 20), 4)::DECIMAL(19, 4)
    END AS bid_limit
FROM (SELECT DISTINCT * FROM bid_calls)
