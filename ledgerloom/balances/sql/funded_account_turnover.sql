-- uses: book, period_days
WITH steps AS (
    SELECT address, coalesce(date, DATE '0001-01-01') AS since,
           sum(coalesce(sum(value), 0)) OVER (PARTITION BY address ORDER BY date NULLS FIRST) > 0
               AS is_funded
    FROM book WHERE address IS NOT NULL GROUP BY address, date
), states AS (
    SELECT date, arg_max(is_funded, since) AS funded,
           coalesce(arg_max(is_funded, since) FILTER (since < date), false) AS day_before,
           coalesce(bool_or(is_funded) FILTER (since < date), false) AS ever_before
    FROM period_days LEFT JOIN steps ON since <= date
    GROUP BY date, address
)
SELECT date, count(*) FILTER (funded AND NOT ever_before) AS first_funded,
       count(*) FILTER (funded AND NOT day_before AND ever_before) AS funded_again,
       count(*) FILTER (day_before AND NOT funded) AS emptied,
       count(*) FILTER (funded) AS funded_count
FROM states GROUP BY date
