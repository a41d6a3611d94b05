-- uses: distinct_blocks
WITH bakers AS (
    SELECT "cycle", count(*) AS made, sum(made) OVER (PARTITION BY "cycle") AS all_made,
           row_number() OVER busiest_first AS place, sum(made) OVER busiest_first AS so_far
    FROM distinct_blocks WHERE "cycle" IS NOT NULL AND baker IS NOT NULL
    GROUP BY "cycle", baker
    WINDOW busiest_first AS (PARTITION BY "cycle" ORDER BY count(*) DESC, baker)
)
SELECT "cycle", sum(made)::BIGINT AS block_count, count(*) AS baker_count,
       max(made / all_made) AS top_share,
       min(place) FILTER (3 * so_far > all_made) AS bakers_for_third,
       min(place) FILTER (2 * so_far > all_made) AS bakers_for_half
FROM bakers GROUP BY "cycle"
