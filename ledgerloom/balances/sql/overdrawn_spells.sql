-- uses: closing_balances
SELECT address, min(date) AS first_date, max(date) AS last_date, min(balance) AS lowest_balance
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY address ORDER BY date))::INT AS spell
    FROM closing_balances WHERE balance < 0
)
GROUP BY address, spell
