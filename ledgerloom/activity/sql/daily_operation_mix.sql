-- uses: all_operations
WITH days AS (
    SELECT min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date FROM all_operations
)
SELECT date,
       count(*) FILTER (operation_kind = 'transaction') AS transactions,
       count(*) FILTER (operation_kind = 'endorsement') AS endorsements,
       count(*) FILTER (operation_kind = 'delegation') AS delegations,
       count(*) FILTER (operation_kind = 'origination') AS originations,
       count(*) FILTER (operation_kind = 'ballot') AS ballots,
       count(*) FILTER (operation_kind = 'proposals') AS proposals,
       count(internal_operation_index) AS internal_count,
       count(DISTINCT operation_hash) AS batch_count
FROM days LEFT JOIN all_operations USING (date) GROUP BY date
