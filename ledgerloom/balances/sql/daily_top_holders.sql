-- uses: closing_balances
SELECT date, row_number() OVER (PARTITION BY date ORDER BY balance DESC, address) AS position,
       address, balance
FROM closing_balances WHERE balance > 0
QUALIFY position <= 10
