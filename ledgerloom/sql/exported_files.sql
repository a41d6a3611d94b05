-- uses: fetched_updates, declared_columns
WITH days AS (
    SELECT min(block_date) + unnest(range(max(block_date) - min(block_date) + 1))::INT AS block_date
    FROM fetched_blocks
), files AS (
    SELECT unnest((SELECT list(DISTINCT table_name) FROM declared_columns)) AS table_name,
           block_date
    FROM days
), lines AS (
    SELECT 'blocks' AS table_name, block_date, level FROM fetched_blocks
    UNION ALL SELECT 'balance_updates', block_date, level FROM fetched_updates
    UNION ALL SELECT kind || '_operations', block_date, level FROM fetched_contents
)
SELECT table_name, block_date, count(level) AS row_count,
       min(level) AS min_level, max(level) AS max_level
FROM files LEFT JOIN lines USING (table_name, block_date)
GROUP BY ALL
