-- uses: fetched_contents
WITH lists AS (
    SELECT level, timestamp, block_hash, block_date, 'block' AS type,
           metadata.balance_updates AS updates
    FROM fetched_blocks
    UNION ALL BY NAME
    SELECT *, 'operation_metadata' AS type, balance_updates AS updates FROM fetched_contents
    UNION ALL BY NAME
    SELECT *, if(internal_operation_index IS NULL, '', 'internal_') || 'operation_result' AS type,
           result.status, result.balance_updates AS updates
    FROM fetched_contents
), elements AS (
    SELECT level, timestamp, block_hash, block_date, type, operation_hash, operation_group_index,
           operation_index, content_index, internal_operation_index,
           generate_subscripts(updates, 1) - 1 AS balance_update_index, status, unnest(updates) AS u
    FROM lists
)
SELECT * EXCLUDE (u), u.kind, u.contract, u.delegate, u.change, u.category
FROM elements WHERE u IS NOT NULL
