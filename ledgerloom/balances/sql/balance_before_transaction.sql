-- uses: book
SELECT *, CASE WHEN balance_before > 0 THEN amount / balance_before END AS share_sent
FROM (
    SELECT level, operation_hash, content_index, source, amount, (
        SELECT coalesce(sum(value), 0)::BIGINT FROM book b
        WHERE b.address = t.source AND (b.level IS NULL OR b.level < t.level)
    ) AS balance_before
    FROM transaction_operations t
    WHERE source IS NOT NULL AND internal_operation_index IS NULL
)
