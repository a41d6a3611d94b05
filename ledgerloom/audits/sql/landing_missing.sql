-- uses: declared_columns
WITH files AS (
    SELECT DISTINCT table_name, DATE '2018-06-30' + unnest(range(8))::INT AS block_date
    FROM declared_columns
), landed AS (
    SELECT DISTINCT table_name, block_date, true AS found FROM landed_lines
)
SELECT block_date, count(found) = count(*) AS ready,
       coalesce(list(table_name ORDER BY table_name) FILTER (found IS NULL), []) AS missing_tables
FROM files LEFT JOIN landed USING (table_name, block_date) GROUP BY block_date
