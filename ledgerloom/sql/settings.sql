SELECT source, delegate, level, (timestamp AT TIME ZONE 'UTC')::DATE AS date,
       row_number() OVER (
           PARTITION BY source
           ORDER BY level, operation_group_index, operation_index, content_index,
                    internal_operation_index NULLS FIRST, delegate NULLS FIRST
       ) AS turn
FROM delegation_operations
WHERE status = 'applied' AND source IS NOT NULL
