-- uses: transfers
WITH sides AS (
    SELECT source AS address, destination AS other, true AS sends, * FROM transfers
    UNION ALL SELECT destination, source, false, * FROM transfers
)
SELECT address, count(*) FILTER (sends) AS sent_count,
       sum(if(sends, amount, 0))::BIGINT AS sent_amount,
       count(*) FILTER (NOT sends) AS received_count,
       sum(if(sends, 0, amount))::BIGINT AS received_amount,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(DISTINCT date) AS active_days, count(DISTINCT other) AS counterparty_count,
       first(other ORDER BY moved DESC, other) AS top_counterparty
FROM (SELECT *, sum(amount) OVER (PARTITION BY address, other) AS moved FROM sides)
GROUP BY address
