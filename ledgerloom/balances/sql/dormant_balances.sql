-- uses: book
SELECT (DATE '2018-10-31' - last_spent) // 7 AS idle_weeks, count(*) AS holder_count,
       sum(balance)::BIGINT AS total_balance
FROM (
    SELECT sum(value) AS balance, max(date) FILTER (is_spendable AND value < 0) AS last_spent
    FROM book WHERE address IS NOT NULL AND (date IS NULL OR date <= DATE '2018-10-31')
    GROUP BY address
)
WHERE balance > 0 GROUP BY idle_weeks
