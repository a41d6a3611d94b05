-- uses: book
WITH nets AS (
    SELECT address, coalesce(date, (SELECT min(date) FROM book)) AS day, sum(value) AS net
    FROM book WHERE address IS NOT NULL GROUP BY ALL
), ranges AS (
    SELECT *, sum(abs(net)) OVER (PARTITION BY address, net > 0 ORDER BY day) AS last_unit,
           last_unit - abs(net) AS units_before
    FROM nets WHERE net <> 0 AND day IS NOT NULL
), matches AS (
    SELECT spent.day, spent.day - got.day AS age, least(spent.last_unit, got.last_unit)
               - greatest(spent.units_before, got.units_before) AS units
    FROM ranges spent JOIN ranges got USING (address)
    WHERE spent.net < 0 AND got.net > 0 AND got.day < spent.day
)
SELECT day AS date, spent::BIGINT AS spent, (spent - coalesce(covered, 0))::BIGINT AS uncovered,
       coalesce(held, 0)::DOUBLE AS unit_days, held::DOUBLE / covered AS mean_age
FROM (SELECT day, -sum(net) AS spent FROM ranges WHERE net < 0 GROUP BY day)
LEFT JOIN (
    SELECT day, sum(units) AS covered, sum(units * age) AS held
    FROM matches WHERE units > 0 GROUP BY day
) USING (day)
