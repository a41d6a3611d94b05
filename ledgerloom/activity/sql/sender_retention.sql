-- uses: transactions
WITH sent AS (
    SELECT source, date_trunc('week', date)::DATE AS week,
           min(week) OVER (PARTITION BY source) AS cohort_week, max(week) OVER () AS last_week
    FROM transactions
    WHERE status = 'applied' AND source IS NOT NULL AND internal_operation_index IS NULL
)
SELECT cohort_week, week_offset, count(DISTINCT source) AS cohort_size,
       count(DISTINCT source) FILTER (week - cohort_week = 7 * week_offset) AS active_senders,
       active_senders / cohort_size AS retention
FROM (SELECT *, unnest(range((last_week - cohort_week) // 7 + 1)) AS week_offset FROM sent)
GROUP BY cohort_week, week_offset
