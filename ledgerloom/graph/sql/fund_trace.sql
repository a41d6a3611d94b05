-- uses: transfers
WITH RECURSIVE arrivals AS (
    SELECT address, 0::BIGINT AS hops, min(level) AS level FROM migrations
    WHERE kind = 'invoice' AND address IS NOT NULL AND level IS NOT NULL GROUP BY address
    UNION
    SELECT destination, hops + 1, t.level
    FROM arrivals a JOIN transfers t ON source = address AND t.level > a.level WHERE hops < 6
)
SELECT address, min(hops) AS hops, min(level) AS earliest_level FROM arrivals GROUP BY address
