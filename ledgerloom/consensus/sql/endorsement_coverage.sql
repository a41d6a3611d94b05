-- uses: distinct_blocks
WITH claims AS (
    SELECT block_hash, slot, count(DISTINCT delegate) AS claimants
    FROM (SELECT block_hash, delegate, unnest(slots) AS slot FROM endorsement_operations)
    GROUP BY ALL
)
SELECT block_hash, level, count(claimants) AS covered_count,
       coalesce(list(slot ORDER BY slot) FILTER (claimants IS NULL), []) AS missed_slots,
       count(*) FILTER (claimants > 1) AS contested_count,
       (SELECT count(DISTINCT delegate) FROM endorsement_operations e
        WHERE e.block_hash = b.block_hash) AS endorser_count
FROM (SELECT block_hash, level, unnest(range(32)) AS slot FROM distinct_blocks) b
LEFT JOIN claims USING (block_hash, slot)
GROUP BY block_hash, level
