-- uses: recorded
WITH RECURSIVE arrows AS (SELECT prev_leader_id AS source, bidder_id AS target FROM recorded WHERE is_handover),
nodes AS (
    SELECT bidder_id, sum(taken)::BIGINT AS leads_taken, sum(1 - taken)::BIGINT AS leads_lost, count(*) OVER () AS size
    FROM (SELECT target AS bidder_id, 1 AS taken FROM arrows UNION ALL SELECT source, 0 FROM arrows)
    GROUP BY bidder_id
),
scores (iteration, bidder_id, leads_taken, leads_lost, score) AS (
    SELECT 0, bidder_id, leads_taken, leads_lost, 1::DOUBLE / size FROM nodes
    UNION ALL
    SELECT
        s.iteration + 1, n.bidder_id, n.leads_taken, n.leads_lost,
        0.15 / size + 0.85 * (coalesce(received, 0) + sum(IF(s.leads_lost = 0, s.score, 0)) OVER () / size)
    FROM scores AS s
    JOIN nodes AS n USING (bidder_id)
    LEFT JOIN (
        SELECT target, sum(score / leads_lost) AS received FROM scores JOIN arrows ON source = bidder_id GROUP BY target
    ) ON target = n.bidder_id
    WHERE s.iteration < 20
)
SELECT bidder_id, leads_taken, leads_lost, score FROM scores WHERE iteration = 20
