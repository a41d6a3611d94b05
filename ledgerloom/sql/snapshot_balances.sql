-- uses: book, period_days
SELECT address, d.date, (sum(value) FILTER (b.date IS NULL OR b.date <= d.date))::BIGINT AS balance
FROM book b JOIN period_days d ON d.date <= DATE '2018-10-25'
GROUP BY address, d.date
HAVING min(b.date) <= d.date AND (d.date < DATE '2018-10-25' OR max(b.date) > d.date)
