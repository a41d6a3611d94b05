-- uses: declared_lines
SELECT table_name, name AS field_name, count(DISTINCT line_id) AS line_count,
       min(block_date) AS first_date, max(block_date) AS last_date
FROM (SELECT line_id, table_name, block_date, unnest(json_keys(doc)) AS name FROM declared_lines)
ANTI JOIN declared_columns USING (table_name, name)
GROUP BY ALL
