-- uses: book
SELECT address, date, sum(value)::BIGINT AS balance_increment FROM book GROUP BY ALL
