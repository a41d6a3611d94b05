-- uses: checked_lines
WITH loads AS (
    SELECT table_name AS task, count(line_id) AS lines, CASE
        WHEN table_name NOT IN (SELECT table_name FROM landed_lines WHERE block_date = '2018-07-06')
            THEN 'waiting'
        WHEN count(reason) > 0 THEN 'failed' ELSE 'done' END AS state
    FROM (SELECT DISTINCT table_name FROM declared_columns)
    LEFT JOIN checked_lines USING (table_name)
    GROUP BY table_name
), due AS (
    SELECT table_name, (doc ->> 'timestamp')[:10] AS day,
           try_cast(doc ->> 'level' AS BIGINT) AS level,
           try_cast(doc ->> 'number_of_operations' AS BIGINT) AS announced
    FROM checked_lines WHERE day <= '2018-07-06'
), checks AS (
    SELECT 'blocks_count' AS task, 'blocks' AS needs, max(level) + 1 = count(*) AS holds
    FROM due WHERE table_name = 'blocks'
    UNION ALL
    SELECT 'blocks_have_latest', 'blocks', max(day) = '2018-07-06'
    FROM due WHERE table_name = 'blocks'
    UNION ALL
    SELECT 'operations_count', '%', sum(announced) FILTER (table_name = 'blocks')
               = count(*) FILTER (table_name LIKE '%operations')
    FROM due
)
SELECT task, state, if(state = 'done', lines, NULL) AS row_count FROM loads
UNION ALL
SELECT 'operations', if(bool_and(state = 'done'), 'done', 'skipped'),
       if(bool_and(state = 'done'), sum(lines) FILTER (task LIKE '%operations'), NULL)::BIGINT
FROM loads
UNION ALL
SELECT task, CASE
    WHEN EXISTS (FROM loads l WHERE l.task LIKE needs AND l.state <> 'done') THEN 'skipped'
    WHEN holds THEN 'done' ELSE 'failed' END, NULL
FROM checks
