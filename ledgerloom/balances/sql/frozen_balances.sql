WITH updates AS (
    SELECT delegate, level, change,
           if(category IN ('deposits', 'fees', 'rewards'), category, 'other') AS category,
           (sum(change) OVER (PARTITION BY delegate ORDER BY level))::BIGINT AS frozen
    FROM balance_updates
    WHERE kind = 'freezer' AND delegate IS NOT NULL AND coalesce(status, 'applied') = 'applied'
)
SELECT delegate,
       sum(if(category = 'deposits', change, 0))::BIGINT AS deposits,
       sum(if(category = 'fees', change, 0))::BIGINT AS fees,
       sum(if(category = 'rewards', change, 0))::BIGINT AS rewards,
       sum(if(category = 'other', change, 0))::BIGINT AS other,
       sum(change)::BIGINT AS total_frozen, max(frozen) AS peak_frozen,
       first(level ORDER BY frozen DESC, level) AS peak_level
FROM updates GROUP BY delegate
