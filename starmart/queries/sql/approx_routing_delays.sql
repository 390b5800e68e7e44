-- The job reads its quantiles off a histogram of whole days, so they are exact.
WITH ranked AS (
    SELECT company_name, submission_channel, days_to_company AS days,
           100 * row_number() OVER (pair ORDER BY days) AS reached, count(*) OVER pair AS n
    FROM facts
    WHERE company_name IS NOT NULL AND days_to_company IS NOT NULL
    WINDOW pair AS (PARTITION BY company_name, submission_channel)
)
SELECT company_name, submission_channel, count(*) AS delay_count, max(days) AS max_days,
       min(days) FILTER (reached >= 50 * n) AS p50_days,
       min(days) FILTER (reached >= 90 * n) AS p90_days,
       min(days) FILTER (reached >= 99 * n) AS p99_days
FROM ranked
GROUP BY ALL
