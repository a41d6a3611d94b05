-- uses: book, period_days
SELECT address, d.date, coalesce(sum(value), 0)::BIGINT AS balance
FROM book b JOIN period_days d ON b.date IS NULL OR b.date <= d.date
WHERE address IS NOT NULL
GROUP BY ALL
