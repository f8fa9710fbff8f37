-- uses: bidder_rivalries
WITH RECURSIVE links AS (
    SELECT bidder_a AS bidder_id, bidder_b AS rival FROM bidder_rivalries
    UNION ALL
    SELECT bidder_b, bidder_a FROM bidder_rivalries
),
reached (group_id, bidder_id) AS (
    SELECT bidder_id, bidder_id FROM links GROUP BY bidder_id HAVING bidder_id < min(rival)
    UNION
    SELECT group_id, rival FROM reached JOIN links USING (bidder_id)
)
SELECT bidder_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, rival_count
FROM (SELECT bidder_id, min(group_id) AS group_id FROM reached GROUP BY bidder_id)
JOIN (SELECT bidder_id, count(*) AS rival_count FROM links GROUP BY bidder_id) USING (bidder_id)
