SELECT period, proposal, count(DISTINCT source) AS supporter_count, min(level) AS first_level,
       rank() OVER (PARTITION BY period ORDER BY supporter_count DESC) AS position
FROM (SELECT period, source, level, unnest(proposals) AS proposal FROM proposals_operations)
WHERE period IS NOT NULL AND source IS NOT NULL AND proposal IS NOT NULL
GROUP BY period, proposal
