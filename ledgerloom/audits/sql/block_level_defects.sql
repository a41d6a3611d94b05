WITH missing AS (
    SELECT unnest(range(max(level))) AS level FROM blocks EXCEPT SELECT level FROM blocks
)
SELECT 'gap' AS defect, min(level) AS first_level, max(level) AS last_level, 0::BIGINT AS row_count
FROM (SELECT level, level - row_number() OVER (ORDER BY level) AS run FROM missing)
GROUP BY run
UNION ALL
SELECT if(count(DISTINCT block_hash) > 1, 'rival', 'repeat'), level, level, count(*)
FROM blocks WHERE level >= 0 GROUP BY level HAVING count(*) > 1
