-- uses: dated_blocks, all_operations
WITH days AS (
    SELECT DATE '2018-06-30'
           + unnest(range(greatest(max(date),
           DATE '2018-10-31') - DATE '2018-06-30' + 1))::INT AS ds
    FROM dated_blocks
), compared AS (
    SELECT 'blocks_count' AS check_name, ds,
           (SELECT max(level) + 1 FROM dated_blocks WHERE date <= ds) AS expected,
           (SELECT count(*) FROM dated_blocks WHERE date <= ds) AS actual
    FROM days
    UNION ALL
    SELECT 'blocks_have_latest', ds, 1, (SELECT count(*) FROM dated_blocks WHERE date = ds)
    FROM days
    UNION ALL
    SELECT 'operations_count', ds,
           (SELECT sum(number_of_operations)::BIGINT FROM dated_blocks WHERE date <= ds),
           (SELECT count(*) FROM all_operations WHERE date <= ds)
    FROM days
)
SELECT *,
       if(check_name = 'blocks_have_latest', actual >= 1, actual IS NOT DISTINCT FROM expected)
           AS passed
FROM compared
