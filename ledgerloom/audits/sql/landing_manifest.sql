-- uses: declared_columns
WITH days AS (
    SELECT DATE '2018-06-30' + unnest(range(max(block_date) - DATE '2018-06-30' + 1))::INT
        AS block_date
    FROM landed_lines
), files AS (
    SELECT unnest((SELECT list(DISTINCT table_name) FROM declared_columns)) AS table_name,
           block_date
    FROM days
), counted AS (
    SELECT table_name, block_date, count(*) FILTER (regexp_matches(line, '\S')) AS row_count
    FROM landed_lines GROUP BY ALL
)
SELECT table_name, block_date,
       CASE WHEN row_count > 0 THEN 'landed' WHEN row_count = 0 THEN 'empty' ELSE 'missing' END
           AS state,
       row_count
FROM files LEFT JOIN counted USING (table_name, block_date)
