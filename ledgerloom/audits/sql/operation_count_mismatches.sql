-- uses: all_operations
SELECT block_hash, coalesce(b.level, o.level) AS level, coalesce(b.n, 0) AS block_rows,
       coalesce(b.announced, 0)::BIGINT AS expected, coalesce(o.n, 0) AS actual
FROM (
    SELECT block_hash, min(level) AS level, count(*) AS n, sum(number_of_operations) AS announced
    FROM blocks GROUP BY ALL
) b
FULL JOIN (
    SELECT block_hash, min(level) AS level, count(*) AS n FROM all_operations GROUP BY ALL
) o USING (block_hash)
WHERE expected <> actual
