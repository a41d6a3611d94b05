SELECT level, timestamp, (timestamp AT TIME ZONE 'UTC')::DATE AS date, address, value, is_spendable
FROM (
    SELECT level, timestamp, CASE kind WHEN 'contract' THEN contract ELSE delegate END AS address,
           change AS value, kind = 'contract' AS is_spendable
    FROM balance_updates
    WHERE coalesce(status, 'applied') = 'applied'
    UNION ALL
    SELECT level, timestamp, address, balance_change, true FROM migrations
)
