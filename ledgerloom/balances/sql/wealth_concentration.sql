-- uses: closing_balances
WITH ranked AS (
    SELECT date, balance, row_number() OVER rising AS i, sum(balance) OVER rising AS up_to_here,
           count(*) OVER (PARTITION BY date) AS n, sum(balance) OVER (PARTITION BY date) AS s
    FROM closing_balances
    WHERE balance > 0 AND date = last_day(date)
    WINDOW rising AS (PARTITION BY date ORDER BY balance, address)
)
SELECT date, n AS holder_count, s::BIGINT AS total_balance,
       2 * sum(i * balance::HUGEINT) / (n * s) - (n + 1) / n AS gini,
       sum(balance) FILTER (n - i < ceil(n / 100)) / s AS top_percent_share,
       min(n - i + 1) FILTER (2 * (s - up_to_here + balance) > s) AS holders_for_half
FROM ranked GROUP BY date, n, s
