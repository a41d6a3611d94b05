-- uses: checked_lines
SELECT line_id, table_name, block_date, reason, field_name
FROM checked_lines WHERE reason IS NOT NULL
