-- uses: transactions
SELECT grain, period_start, status, count(*) AS transaction_count,
       coalesce(sum(amount), 0)::BIGINT AS amount_sum, coalesce(sum(fee), 0)::BIGINT AS fee_sum,
       max(amount) AS max_amount, count(DISTINCT source) AS sender_count
FROM (
    SELECT 'day' AS grain, date AS period_start, * FROM transactions
    UNION ALL SELECT 'month', date_trunc('month', date)::DATE, * FROM transactions
    UNION ALL SELECT 'all', NULL, * FROM transactions
)
GROUP BY ALL
