WITH sent AS (
    SELECT block_hash, operation_group_index, operation_index, content_index,
           internal_operation_index, coalesce(sum(amount), 0)::BIGINT AS amount
    FROM transaction_operations WHERE status = 'applied' GROUP BY ALL
)
SELECT s.*, sum(if(change > 0, change, 0))::BIGINT AS credited,
       sum(if(change < 0, -change, 0))::BIGINT AS debited
FROM sent s LEFT JOIN balance_updates u
  ON u.block_hash = s.block_hash AND u.operation_group_index = s.operation_group_index
 AND u.operation_index = s.operation_index AND u.content_index = s.content_index
 AND u.internal_operation_index IS NOT DISTINCT FROM s.internal_operation_index
 AND u.status = 'applied' AND u.type IN ('operation_result', 'internal_operation_result')
GROUP BY ALL HAVING credited <> max(s.amount) OR debited <> max(s.amount)
