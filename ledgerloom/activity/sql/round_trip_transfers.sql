-- uses: transfers
SELECT t.operation_hash, t.source, t.destination, t.amount, t.timestamp,
       min(r.timestamp) AS first_return_at, count(*) AS return_count,
       sum(r.amount)::BIGINT AS returned_amount
FROM (SELECT *, row_number() OVER () AS copy FROM transfers) t
JOIN transfers r ON r.source = t.destination AND r.destination = t.source
    AND epoch_us(r.timestamp) - epoch_us(t.timestamp) BETWEEN 1 AND 168 * 3600000000
GROUP BY t.copy, t.operation_hash, t.source, t.destination, t.amount, t.timestamp
