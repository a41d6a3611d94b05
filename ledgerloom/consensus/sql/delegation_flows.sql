-- uses: settings
WITH settled AS (
    SELECT * FROM settings QUALIFY turn = max(turn) OVER (PARTITION BY source, level)
), moves AS (
    SELECT *, lag(delegate) OVER (PARTITION BY source ORDER BY level) AS from_baker FROM settled
)
SELECT from_baker, delegate AS to_baker, count(*) AS move_count,
       count(DISTINCT source) AS delegator_count, max(level) AS last_level
FROM moves WHERE delegate IS DISTINCT FROM from_baker GROUP BY ALL
