-- uses: transactions
WITH sides AS (
    SELECT DISTINCT date, unnest([source, destination]) AS address
    FROM transactions WHERE status = 'applied'
), active AS (
    SELECT *, min(date) OVER (PARTITION BY address) AS first_date FROM sides
), days AS (
    SELECT min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date FROM active
)
SELECT d.date, count(DISTINCT address) FILTER (a.date = d.date) AS active_1d,
       count(DISTINCT address) FILTER (a.date > d.date - 7) AS active_7d,
       count(DISTINCT address) AS active_30d,
       count(DISTINCT address) FILTER (first_date = d.date) AS new_addresses
FROM days d LEFT JOIN active a ON a.date BETWEEN d.date - 29 AND d.date
GROUP BY d.date
