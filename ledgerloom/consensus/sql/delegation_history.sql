-- uses: settings
WITH settled AS (
    SELECT * FROM settings QUALIFY turn = max(turn) OVER (PARTITION BY source, level)
), changes AS (
    SELECT * FROM settled
    QUALIFY delegate IS DISTINCT FROM lag(delegate) OVER (PARTITION BY source ORDER BY level)
)
SELECT source, delegate, level AS from_level,
       lead(level) OVER (PARTITION BY source ORDER BY level) AS to_level
FROM changes QUALIFY delegate IS NOT NULL
