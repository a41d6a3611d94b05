-- uses: transactions
SELECT date, is_call, n AS fee_count, fees[(50 * n + 99) // 100] AS p50,
       fees[(90 * n + 99) // 100] AS p90, fees[(99 * n + 99) // 100] AS p99, fees[n] AS max_fee
FROM (
    SELECT date, parameters IS NOT NULL AS is_call, count(*) AS n, list(fee ORDER BY fee) AS fees
    FROM transactions WHERE fee IS NOT NULL AND internal_operation_index IS NULL GROUP BY ALL
)
