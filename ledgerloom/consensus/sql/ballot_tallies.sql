WITH votes AS (
    SELECT period, proposal, source, first(
        ballot ORDER BY level, operation_group_index, operation_index, content_index,
                        internal_operation_index NULLS FIRST, ballot
    ) AS vote
    FROM ballot_operations
    WHERE period IS NOT NULL AND proposal IS NOT NULL AND source IS NOT NULL
      AND ballot IN ('yay', 'nay', 'pass')
    GROUP BY ALL
), electorates AS (
    SELECT voting_period AS period, list(DISTINCT baker) AS bakers
    FROM blocks WHERE baker IS NOT NULL GROUP BY ALL
)
SELECT period, proposal, count(*) FILTER (vote = 'yay') AS yay_count,
       count(*) FILTER (vote = 'nay') AS nay_count, count(*) FILTER (vote = 'pass') AS pass_count,
       yay_count / nullif(yay_count + nay_count, 0) AS approval,
       count(*) FILTER (list_contains(bakers, source)) / max(len(bakers)) AS baker_turnout
FROM votes LEFT JOIN electorates USING (period) GROUP BY period, proposal
