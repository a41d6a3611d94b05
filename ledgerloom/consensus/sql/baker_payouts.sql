-- uses: settings, transfers
SELECT source AS baker, date_trunc('month', date)::DATE AS month, count(*) AS payout_count,
       sum(amount)::BIGINT AS payout_amount, count(DISTINCT destination) AS recipient_count
FROM transfers t
WHERE source = (
    SELECT first(delegate ORDER BY turn DESC) FROM settings s
    WHERE s.source = t.destination AND s.level < t.level
)
GROUP BY ALL
