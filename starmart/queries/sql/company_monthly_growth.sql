WITH monthly AS (
    SELECT company_name AS name, month_start_date AS month, count(*) AS n
    FROM facts
    WHERE company_name IS NOT NULL AND received_date <= DATE '2026-07-31'
    GROUP BY ALL
)
SELECT c.name AS company_name, c.month AS month_start_date, c.n AS complaint_count,
       if(c.month >= DATE '2020-02-01', coalesce(m.n, 0), NULL) AS previous_month_count,
       if(c.month >= DATE '2021-01-01', coalesce(y.n, 0), NULL) AS previous_year_count,
       c.n / y.n - 1 AS year_growth,
       c.n / sum(c.n) OVER (PARTITION BY c.month) AS month_share,
       (rank() OVER (PARTITION BY c.month ORDER BY c.n DESC))::INT AS month_rank
FROM monthly c
LEFT JOIN monthly m ON m.name = c.name AND m.month = c.month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.name = c.name AND y.month = c.month - INTERVAL 1 YEAR
