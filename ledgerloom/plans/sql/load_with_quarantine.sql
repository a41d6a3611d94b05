-- uses: checked_lines
SELECT line_id, unnest(json_transform(doc, '{
    "level": "BIGINT", "timestamp": "TIMESTAMPTZ", "block_hash": "VARCHAR", "branch": "VARCHAR",
    "signature": "VARCHAR", "operation_hash": "VARCHAR", "operation_group_index": "BIGINT",
    "operation_index": "BIGINT", "content_index": "BIGINT", "internal_operation_index": "BIGINT",
    "source": "VARCHAR", "destination": "VARCHAR", "fee": "BIGINT", "amount": "BIGINT",
    "counter": "BIGINT", "gas_limit": "BIGINT", "storage_limit": "BIGINT", "status": "VARCHAR",
    "consumed_gas": "BIGINT", "storage_size": "BIGINT", "parameters": "VARCHAR"
}'))
FROM checked_lines WHERE table_name = 'transaction_operations' AND reason IS NULL
