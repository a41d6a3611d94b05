-- uses: transfers
WITH RECURSIVE links AS (
    SELECT source AS one, destination AS other FROM transfers
    UNION SELECT destination, source FROM transfers
), reach AS (
    SELECT one AS address, one AS origin FROM links GROUP BY one HAVING one < min(other)
    UNION
    SELECT other, origin FROM reach JOIN links ON one = address WHERE other > origin
)
SELECT address, component, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT address, min(origin) AS component FROM reach GROUP BY address)
