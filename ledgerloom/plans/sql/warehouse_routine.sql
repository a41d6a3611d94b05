-- uses: checked_lines
WITH runs AS (
    SELECT unnest([DATE '2018-07-02', DATE '2018-07-05', DATE '2018-07-06']) AS ds
), loads AS (
    SELECT ds, table_name, has_file,
           max(if(has_file, ds, NULL)) OVER (PARTITION BY table_name ORDER BY ds) AS loaded_up_to
    FROM (
        SELECT *, (table_name, ds) IN (SELECT (table_name, block_date) FROM landed_lines) AS has_file
        FROM runs, (SELECT DISTINCT table_name FROM declared_columns)
    )
), typed AS (
    SELECT table_name, block_date, (doc ->> 'timestamp')[:10]::DATE AS day,
           (doc ->> 'level')::BIGINT AS level,
           if(table_name = 'blocks', doc ->> 'number_of_operations', NULL)::BIGINT AS announced,
           list(CASE type
               WHEN 'bigint' THEN (doc ->> name)::BIGINT::VARCHAR
               WHEN 'timestamp' THEN (doc ->> name)::TIMESTAMP::VARCHAR
               WHEN 'array<bigint>' THEN coalesce((doc -> name)::BIGINT[], [])::VARCHAR
               WHEN 'array<string>' THEN to_json(coalesce((doc -> name)::VARCHAR[], []))::VARCHAR
               ELSE doc ->> name END ORDER BY place) AS columns
    FROM checked_lines JOIN declared_columns USING (table_name)
    WHERE reason IS NULL GROUP BY line_id, table_name, block_date, doc
), stored AS (
    SELECT DISTINCT ds, typed.* EXCLUDE (block_date)
    FROM loads JOIN typed USING (table_name) WHERE block_date <= loaded_up_to
), totals AS (
    SELECT runs.ds, max(level) FILTER (table_name = 'blocks') + 1 AS levels,
           count(*) FILTER (table_name = 'blocks') AS blocks,
           count(*) FILTER (table_name = 'blocks' AND day = runs.ds) AS latest,
           sum(announced)::BIGINT AS announced,
           count(*) FILTER (table_name LIKE '%operations') AS operations
    FROM runs LEFT JOIN stored ON stored.ds = runs.ds AND day <= runs.ds GROUP BY runs.ds
), checks AS (
    SELECT ds, 'blocks_count' AS task, levels AS expected, blocks AS actual,
           levels = blocks AS holds, 'blocks' AS needs
    FROM totals
    UNION ALL SELECT ds, 'blocks_have_latest', 1, latest, latest > 0, 'blocks' FROM totals
    UNION ALL SELECT ds, 'operations_count', announced, operations, announced = operations,
                     '%operations'
    FROM totals
), judged AS (
    SELECT *, EXISTS (
        FROM loads WHERE loads.ds = checks.ds AND NOT has_file
            AND (table_name = 'blocks' OR table_name LIKE needs)
    ) AS skipped
    FROM checks
)
SELECT ds, table_name AS task, if(has_file, 'done', 'waiting') AS state, NULL::BIGINT AS expected,
       count(level) AS actual
FROM loads LEFT JOIN stored USING (ds, table_name) GROUP BY ALL
UNION ALL
SELECT ds, task, CASE WHEN skipped THEN 'skipped' WHEN holds THEN 'done' ELSE 'failed' END,
       if(skipped, NULL, expected), if(skipped, NULL, actual)
FROM judged
