-- uses: book, period_days
SELECT d.date, coalesce(sum(value) FILTER (is_spendable), 0)::BIGINT AS spendable,
       coalesce(sum(value) FILTER (NOT is_spendable), 0)::BIGINT AS frozen,
       spendable + frozen AS total_supply,
       coalesce(sum(value) FILTER (b.date = d.date), 0)::BIGINT AS net_issuance
FROM period_days d LEFT JOIN book b ON b.date IS NULL OR b.date <= d.date
GROUP BY d.date
