-- uses: settings, closing_balances
WITH chosen AS (
    SELECT d.date, source, first(delegate ORDER BY turn DESC) AS baker
    FROM period_days d JOIN settings s ON s.date <= d.date
    WHERE d.date = last_day(d.date) GROUP BY ALL
)
SELECT c.date, baker, count(*) FILTER (source <> baker) AS delegator_count,
       coalesce(sum(lent.balance) FILTER (source <> baker), 0)::BIGINT AS delegated_balance,
       coalesce(max(own.balance), 0) AS own_balance
FROM chosen c
LEFT JOIN closing_balances lent ON lent.date = c.date AND lent.address = source
LEFT JOIN closing_balances own ON own.date = c.date AND own.address = baker
WHERE baker IS NOT NULL GROUP BY c.date, baker
