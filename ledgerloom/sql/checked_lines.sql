-- uses: declared_lines
WITH members AS (
    SELECT line_id, place, name, type, required, doc -> name AS member,
           coalesce(json_type(doc -> name), 'NULL') AS member_type
    FROM declared_lines JOIN declared_columns USING (table_name)
    WHERE doc IS NOT NULL
), scalars AS (
    SELECT line_id, place, name, type, member AS value FROM members
    WHERE member_type <> 'NULL' AND NOT (type LIKE 'array%' AND member_type = 'ARRAY')
    UNION ALL
    SELECT line_id, place, name, type[7:-2], unnest(json_extract(member, '$[*]')) FROM members
    WHERE type LIKE 'array%' AND member_type = 'ARRAY'
), faults AS (
    SELECT line_id, 0 AS rank, place, 'missing_required' AS reason, name
    FROM members WHERE required AND member_type = 'NULL'
    UNION ALL
    SELECT line_id, 1, place, 'bad_type', name FROM scalars
    WHERE CASE type
        WHEN 'string' THEN json_type(value) = 'VARCHAR'
        WHEN 'boolean' THEN json_type(value) = 'BOOLEAN'
        WHEN 'bigint' THEN regexp_full_match(value ->> '$', '-?\d+')
            AND try_cast(value ->> '$' AS BIGINT) IS NOT NULL
        WHEN 'timestamp' THEN try_cast(value ->> '$' AS TIMESTAMP) IS NOT NULL
            AND regexp_full_match(
                value ->> '$', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z')
    END IS NOT true
), first_faults AS (
    SELECT DISTINCT ON (line_id) line_id, reason, name FROM faults ORDER BY line_id, rank, place
)
SELECT line_id, table_name, block_date, doc,
       if(doc IS NULL, 'malformed', reason) AS reason, name AS field_name
FROM declared_lines LEFT JOIN first_faults USING (line_id)
