-- uses: distinct_blocks
WITH marked AS (
    SELECT *, block_hash IN (SELECT predecessor FROM blocks WHERE predecessor <> block_hash)
        AS continued
    FROM distinct_blocks
)
SELECT b.block_hash, b.level, p.block_hash IS NULL AS parent_missing,
       (p.block_hash <> b.block_hash AND (p.level <> b.level - 1 OR p.timestamp >= b.timestamp))
           IS true AS parent_mismatch,
       NOT b.continued AND bool_or(b.continued) OVER (PARTITION BY b.level) AS abandoned
FROM marked b LEFT JOIN marked p ON p.block_hash = b.predecessor
QUALIFY parent_missing OR parent_mismatch OR abandoned
