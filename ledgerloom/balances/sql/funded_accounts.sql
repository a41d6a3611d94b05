-- uses: snapshot_balances
SELECT date, count(*) FILTER (balance > 0) AS address_count FROM snapshot_balances
GROUP BY ALL HAVING address_count > 0 ORDER BY ALL DESC
