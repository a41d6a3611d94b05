WITH calls AS (
    SELECT *, CASE WHEN json_valid(parameters) THEN parameters -> '$.entrypoint' END AS named
    FROM transaction_operations WHERE destination IS NOT NULL AND parameters IS NOT NULL
)
SELECT destination, CASE WHEN json_type(named) = 'VARCHAR' THEN named ->> '$' END AS entrypoint,
       count(*) AS call_count, count(*) FILTER (status = 'failed') AS failed_count,
       count(DISTINCT source) AS caller_count,
       avg(consumed_gas) FILTER (status = 'applied') AS mean_gas
FROM calls GROUP BY ALL
