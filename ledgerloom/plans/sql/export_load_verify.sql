-- uses: fetched_contents, declared_columns
WITH totals AS (
    SELECT max(block_date) AS ds, max(level) + 1 AS levels, count(*) AS blocks FROM fetched_blocks
), compared AS (
    SELECT 'blocks_count' AS check_name, ds, levels AS expected, blocks AS actual FROM totals
    UNION ALL
    SELECT 'blocks_have_latest', ds, 1, (SELECT count(*) FROM fetched_blocks WHERE block_date = ds)
    FROM totals
    UNION ALL
    SELECT 'operations_count', (SELECT ds FROM totals),
           if((SELECT blocks FROM totals) > 0, count(*), NULL),
           count(*) FILTER (kind || '_operations' IN (SELECT table_name FROM declared_columns))
    FROM fetched_contents
)
SELECT *, if(check_name = 'blocks_have_latest', actual >= 1, actual = expected) IS true AS passed
FROM compared
