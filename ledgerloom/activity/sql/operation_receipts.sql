WITH contents AS (
    SELECT DISTINCT *, 'transaction' AS kind FROM transaction_operations
    UNION ALL BY NAME SELECT DISTINCT *, 'endorsement' AS kind FROM endorsement_operations
    UNION ALL BY NAME SELECT DISTINCT *, 'delegation' AS kind FROM delegation_operations
    UNION ALL BY NAME SELECT DISTINCT *, 'origination' AS kind FROM origination_operations
    UNION ALL BY NAME SELECT DISTINCT *, 'ballot' AS kind FROM ballot_operations
    UNION ALL BY NAME SELECT DISTINCT *, 'proposals' AS kind FROM proposals_operations
), receipts AS (
    SELECT block_hash, operation_hash, min(level) AS level,
           list(struct_pack(content_index, internal_operation_index, kind, status) ORDER BY
                content_index, internal_operation_index NULLS FIRST, kind, status NULLS FIRST)
               AS contents,
           coalesce(sum(fee), 0)::BIGINT AS fee
    FROM contents GROUP BY block_hash, operation_hash
), effects AS (
    SELECT block_hash, operation_hash, if(kind = 'contract', contract, delegate) AS address,
           sum(change)::BIGINT AS change
    FROM (SELECT DISTINCT * FROM balance_updates)
    WHERE coalesce(status, 'applied') = 'applied' GROUP BY ALL
)
SELECT receipts.*, coalesce(changes, []) AS changes
FROM receipts LEFT JOIN (
    SELECT block_hash, operation_hash, list(struct_pack(address, change) ORDER BY address) AS changes
    FROM effects WHERE address IS NOT NULL AND change <> 0 GROUP BY ALL
) USING (block_hash, operation_hash)
