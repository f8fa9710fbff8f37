-- uses: bid_precheck, bid_submit
SELECT call_id, auction_id, amount, leader_id FROM bid_precheck JOIN bid_submit USING (call_id)
