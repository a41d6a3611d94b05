SELECT block_hash, min(level) AS level, coalesce(sum(fee), 0)::BIGINT AS offered,
       coalesce(sum(change), 0)::BIGINT AS frozen,
       count(*) FILTER (coalesce(fee, change, internal_operation_index) IS NULL) AS unknown_fees,
       if(unknown_fees > 0 AND frozen > offered, 'unknown_fee', 'mismatch') AS finding
FROM (
    FROM transaction_operations
    UNION ALL BY NAME FROM delegation_operations
    UNION ALL BY NAME FROM origination_operations
    UNION ALL BY NAME SELECT block_hash, level, change FROM balance_updates
    WHERE type = 'operation_metadata' AND kind = 'freezer' AND category = 'fees'
)
GROUP BY block_hash HAVING offered <> frozen
