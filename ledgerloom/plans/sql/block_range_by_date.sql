-- uses: dated_blocks
SELECT date AS block_date, min(level) AS start_block, max(level) AS end_block,
       min(level) || ',' || max(level) AS block_range
FROM dated_blocks GROUP BY date
