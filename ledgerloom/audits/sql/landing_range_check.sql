-- uses: checked_lines
WITH levels AS (
    SELECT block_date, level, bool_or(announced) AS announced, bool_or(NOT announced) AS landed
    FROM (
        SELECT block_date, true AS announced, unnest(generate_series(
            try_cast(split_part(line, ',', 1) AS BIGINT),
            try_cast(split_part(line, ',', 2) AS BIGINT)
        )) AS level
        FROM landed_lines WHERE table_name = 'blocks_meta' AND regexp_full_match(line, '\d+,\d+')
        UNION ALL
        SELECT block_date, false, try_cast(doc ->> 'level' AS BIGINT)
        FROM checked_lines WHERE table_name = 'blocks' AND reason IS NULL
    )
    GROUP BY ALL
)
SELECT block_date, count(*) FILTER (announced) AS announced_count,
       count(*) FILTER (landed) AS landed_count, count(*) FILTER (NOT landed) AS missing_count,
       count(*) FILTER (NOT announced) AS unexpected_count
FROM (SELECT DISTINCT block_date FROM landed_lines WHERE table_name IN ('blocks', 'blocks_meta'))
LEFT JOIN levels USING (block_date)
GROUP BY block_date
