-- uses: book
SELECT d.address, d.date,
       (sum(value) FILTER (b.date IS NULL OR b.date <= d.date))::BIGINT AS balance,
       coalesce(min(b.date) FILTER (d.date IS NULL OR b.date > d.date), DATE '2018-10-25')
           AS next_date
FROM (SELECT DISTINCT address, date FROM book) d
JOIN book b ON b.address IS NOT DISTINCT FROM d.address
GROUP BY d.address, d.date
