-- uses: resolved
SELECT *, outcome = 'takeover' AND bidder_id != prev_leader_id AS is_handover
FROM resolved
WHERE outcome IN ('open', 'takeover', 'near_tie', 'raise', 'invalid')
