-- uses: closing_balances
WITH months AS (
    SELECT DISTINCT address, date_trunc('month', date)::DATE AS month
    FROM closing_balances WHERE date >= DATE '2018-07-01'
), days AS (
    SELECT address, month, date FROM months JOIN period_days ON date_trunc('month', date) = month
)
SELECT address, month, avg(coalesce(balance, 0)) AS average_balance,
       min(coalesce(balance, 0)) AS min_balance, max(coalesce(balance, 0)) AS max_balance
FROM days LEFT JOIN closing_balances USING (address, date)
GROUP BY ALL
