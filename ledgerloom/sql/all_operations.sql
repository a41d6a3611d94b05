SELECT level, timestamp, block_hash, branch, signature, operation_hash, operation_group_index,
       operation_index, content_index, internal_operation_index, operation_kind,
       (timestamp AT TIME ZONE 'UTC')::DATE AS date
FROM (
    SELECT *, 'transaction' AS operation_kind FROM transaction_operations
    UNION ALL BY NAME SELECT *, 'endorsement' AS operation_kind FROM endorsement_operations
    UNION ALL BY NAME SELECT *, 'delegation' AS operation_kind FROM delegation_operations
    UNION ALL BY NAME SELECT *, 'origination' AS operation_kind FROM origination_operations
    UNION ALL BY NAME SELECT *, 'ballot' AS operation_kind FROM ballot_operations
    UNION ALL BY NAME SELECT *, 'proposals' AS operation_kind FROM proposals_operations
)
