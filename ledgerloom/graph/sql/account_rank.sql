-- uses: transfers
WITH RECURSIVE links AS (
    SELECT source, destination, sum(amount) / sum(sum(amount)) OVER (PARTITION BY source) AS share
    FROM transfers GROUP BY source, destination
), nodes AS (
    SELECT address, count(*) OVER () AS n, address NOT IN (SELECT source FROM links) AS is_sink
    FROM (SELECT source AS address FROM links UNION SELECT destination FROM links)
), scores AS (
    SELECT 0 AS step, address, is_sink, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, address, s.is_sink,
           (0.15 + 0.85 * sum(if(s.is_sink, score, 0)) OVER ()) / n + 0.85 * coalesce(inflow, 0)
    FROM scores s JOIN nodes USING (address) LEFT JOIN (
        SELECT destination AS address, sum(score * share) AS inflow
        FROM scores JOIN links ON source = scores.address GROUP BY destination
    ) USING (address)
    WHERE step < 20
)
SELECT address, score FROM scores WHERE step = 20
