WITH RECURSIVE links AS (
    SELECT DISTINCT block_hash, predecessor FROM blocks
), descent AS (
    SELECT block_hash, block_hash AS root_hash, 0::BIGINT AS depth FROM links
    WHERE predecessor = block_hash OR predecessor NOT IN (SELECT block_hash FROM links)
    UNION ALL
    SELECT l.block_hash, root_hash, depth + 1
    FROM descent d JOIN links l ON l.predecessor = d.block_hash AND l.block_hash <> d.block_hash
)
SELECT block_hash, root_hash, depth,
       nullif(count(root_hash) OVER (PARTITION BY root_hash), 0) AS segment_size
FROM links LEFT JOIN descent USING (block_hash)
