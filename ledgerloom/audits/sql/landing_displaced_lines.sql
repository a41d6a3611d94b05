-- uses: checked_lines
SELECT table_name, block_date, try_cast((doc ->> 'timestamp')[:10] AS DATE) AS own_date,
       count(*) AS line_count
FROM checked_lines WHERE reason IS NULL AND own_date <> block_date
GROUP BY ALL
