-- uses: distinct_blocks
WITH deeds AS (
    SELECT block_hash, baker, 1 AS baked FROM distinct_blocks
    UNION ALL BY NAME
    SELECT block_hash, delegate AS baker, len(slots) AS slots FROM endorsement_operations
    UNION ALL BY NAME
    SELECT block_hash, delegate AS baker, category, change FROM balance_updates
    WHERE kind = 'freezer' AND coalesce(status, 'applied') = 'applied'
      AND change > 0 AND category IN ('rewards', 'fees')
), cycles AS (
    SELECT block_hash, "cycle", count(*) OVER (PARTITION BY "cycle") AS size FROM distinct_blocks
)
SELECT "cycle", baker, count(baked) AS blocks_baked,
       coalesce(sum(slots), 0)::BIGINT AS slots_endorsed,
       sum(if(category = 'rewards', change, 0))::BIGINT AS rewards,
       sum(if(category = 'fees', change, 0))::BIGINT AS fees, count(baked) / size AS block_share
FROM deeds JOIN cycles USING (block_hash)
WHERE "cycle" IS NOT NULL AND baker IS NOT NULL
GROUP BY "cycle", baker, size
