SELECT source, counter + 1 AS first_missing, lead(counter) OVER rising - 1 AS last_missing,
       max(level) AS level_before, lead(min(level)) OVER rising AS level_after
FROM (
    SELECT source, counter, level FROM transaction_operations
    UNION ALL SELECT source, counter, level FROM delegation_operations
    UNION ALL SELECT source, counter, level FROM origination_operations
)
WHERE source IS NOT NULL AND counter IS NOT NULL
GROUP BY source, counter
WINDOW rising AS (PARTITION BY source ORDER BY counter)
QUALIFY first_missing <= last_missing
