-- uses: book
SELECT address, sum(value)::BIGINT AS balance FROM book
GROUP BY ALL ORDER BY balance DESC NULLS LAST, address NULLS LAST LIMIT 1000
