-- uses: transfers
WITH links AS (SELECT DISTINCT source, destination FROM transfers)
SELECT ab.source AS address, count(*) AS ring_count
FROM links ab JOIN links bc ON bc.source = ab.destination
JOIN links ca ON ca.source = bc.destination AND ca.destination = ab.source
GROUP BY ab.source
