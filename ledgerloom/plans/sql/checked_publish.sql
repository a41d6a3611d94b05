-- uses: daily_checks
WITH runs AS (
    SELECT ds,
           coalesce(list(check_name ORDER BY check_name) FILTER (NOT passed), []) AS failed_checks,
           bool_and(passed) AS published,
           max(actual) FILTER (check_name = 'blocks_count') AS blocks,
           max(actual) FILTER (check_name = 'operations_count') AS operations
    FROM daily_checks
    WHERE ds IN ('2018-07-31', '2018-08-31', '2018-09-30', '2018-10-31') GROUP BY ds
)
SELECT ds, failed_checks, published, max(ds) FILTER (published) OVER so_far AS live_ds,
       arg_max(blocks, ds) FILTER (published) OVER so_far AS live_blocks,
       arg_max(operations, ds) FILTER (published) OVER so_far AS live_operations
FROM runs WINDOW so_far AS (ORDER BY ds)
