WITH RECURSIVE contracts AS (
    SELECT contract, first(source ORDER BY level, source) AS creator
    FROM (SELECT *, unnest(originated_contracts) AS contract FROM origination_operations)
    WHERE status = 'applied' AND source IS NOT NULL AND contract IS NOT NULL GROUP BY contract
), descent AS (
    SELECT contract, creator AS root, 1::BIGINT AS depth
    FROM contracts WHERE creator NOT IN (SELECT contract FROM contracts)
    UNION ALL
    SELECT c.contract, root, depth + 1 FROM descent d JOIN contracts c ON c.creator = d.contract
)
SELECT contract, creator, root, depth,
       nullif(count(root) OVER (PARTITION BY root), 0) AS family_size
FROM contracts LEFT JOIN descent USING (contract)
