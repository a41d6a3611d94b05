WITH contracts AS (
    SELECT DISTINCT ON (contract) contract, source AS creator, level AS created_level, script
    FROM (SELECT *, unnest(originated_contracts) AS contract FROM origination_operations)
    WHERE status = 'applied' AND contract IS NOT NULL
    ORDER BY contract, level, source NULLS LAST, script NULLS LAST
), counted AS (
    SELECT *, nullif(count(script) OVER (PARTITION BY script), 0) AS same_script_count
    FROM contracts
)
SELECT contract, creator, created_level, same_script_count, count(t.level) AS call_count,
       count(DISTINCT t.source) AS caller_count,
       coalesce(sum(amount), 0)::BIGINT AS amount_received, max(timestamp) AS last_call_at
FROM counted LEFT JOIN transaction_operations t ON destination = contract AND status = 'applied'
GROUP BY ALL
