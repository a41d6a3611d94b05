-- uses: checked_lines
SELECT *, (timestamp AT TIME ZONE 'UTC')::DATE AS block_date
FROM (
    SELECT block_date AS folder_date, unnest(json_transform(doc, '{
        "level": "BIGINT", "timestamp": "TIMESTAMPTZ", "block_hash": "VARCHAR", "type": "VARCHAR",
        "operation_hash": "VARCHAR", "operation_group_index": "BIGINT", "operation_index": "BIGINT",
        "content_index": "BIGINT", "internal_operation_index": "BIGINT",
        "balance_update_index": "BIGINT", "status": "VARCHAR", "kind": "VARCHAR",
        "contract": "VARCHAR", "delegate": "VARCHAR", "change": "BIGINT", "category": "VARCHAR"
    }'))
    FROM checked_lines
    WHERE table_name = 'balance_updates' AND reason IS NULL
)
