-- uses: all_operations, distinct_blocks
WITH claims AS (
    SELECT operation_kind || '_operations' AS table_name, block_hash, level, timestamp
    FROM all_operations
    UNION ALL SELECT 'balance_updates', block_hash, level, timestamp FROM balance_updates
    UNION ALL SELECT 'migrations', block_hash, level, timestamp FROM migrations
)
SELECT table_name, block_hash, if(b.level IS NULL, 'no_block', 'disagrees') AS problem,
       count(*) AS row_count, min(c.level) AS min_level
FROM claims c LEFT JOIN distinct_blocks b USING (block_hash)
WHERE block_hash IS NOT NULL
  AND (b.level IS NULL OR c.level <> b.level OR c.timestamp <> b.timestamp)
GROUP BY ALL
