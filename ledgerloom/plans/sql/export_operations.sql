-- uses: fetched_contents
SELECT level, timestamp, block_hash, branch, signature, operation_hash, operation_group_index,
       operation_index, content_index, internal_operation_index, kind AS operation_kind, source,
       destination, delegate, amount, fee, result.status, result.consumed_gas
FROM fetched_contents
