SELECT table_name, (timestamp AT TIME ZONE 'UTC')::DATE AS block_date, count(*) AS rows_before,
       count(DISTINCT content) AS rows_after, rows_before - rows_after AS rows_removed
FROM (
    SELECT 'blocks' AS table_name, timestamp, to_json(t) AS content FROM blocks t
    UNION ALL SELECT 'balance_updates', timestamp, to_json(t) FROM balance_updates t
    UNION ALL SELECT 'transaction_operations', timestamp, to_json(t) FROM transaction_operations t
    UNION ALL SELECT 'endorsement_operations', timestamp, to_json(t) FROM endorsement_operations t
    UNION ALL SELECT 'delegation_operations', timestamp, to_json(t) FROM delegation_operations t
    UNION ALL SELECT 'origination_operations', timestamp, to_json(t) FROM origination_operations t
    UNION ALL SELECT 'ballot_operations', timestamp, to_json(t) FROM ballot_operations t
    UNION ALL SELECT 'proposals_operations', timestamp, to_json(t) FROM proposals_operations t
)
GROUP BY table_name, block_date
