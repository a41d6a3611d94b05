-- uses: book
SELECT address, level, count(*) AS entry_count,
       coalesce(sum(value) FILTER (value > 0), 0)::BIGINT AS credits,
       coalesce(-sum(value) FILTER (value < 0), 0)::BIGINT AS debits,
       (sum(credits - debits) OVER (PARTITION BY address ORDER BY level NULLS FIRST))::BIGINT
           AS closing_balance
FROM book WHERE address IS NOT NULL GROUP BY address, level
