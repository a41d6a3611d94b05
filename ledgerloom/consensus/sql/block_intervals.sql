-- uses: distinct_blocks
SELECT date, count(*) AS interval_count, avg(wait) AS mean_micros,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_micros, max(wait) AS max_micros,
       first(level ORDER BY wait DESC, level) AS slowest_level
FROM (
    SELECT b.date, b.level, epoch_us(b.timestamp) - epoch_us(p.timestamp) AS wait
    FROM distinct_blocks b JOIN distinct_blocks p
      ON p.block_hash = b.predecessor AND p.block_hash <> b.block_hash
)
GROUP BY date
