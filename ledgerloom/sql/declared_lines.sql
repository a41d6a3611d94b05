-- uses: declared_columns
SELECT *,
       CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line::JSON, NULL) END AS doc
FROM landed_lines
WHERE table_name IN (SELECT table_name FROM declared_columns) AND regexp_matches(line, '\S')
