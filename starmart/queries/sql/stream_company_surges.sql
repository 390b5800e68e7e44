WITH daily AS (SELECT company_name, received_date AS day, count(*) AS n FROM facts GROUP BY ALL)
SELECT a.company_name, a.day AS alert_date,
       sum(if(a.day - b.day < 7, b.n, 0))::BIGINT AS week_count,
       sum(if(a.day - b.day < 7, 0, b.n))::BIGINT AS prior_count
FROM daily a JOIN daily b ON a.company_name = b.company_name AND a.day - b.day BETWEEN 0 AND 34
WHERE a.day >= DATE '2020-02-04'
GROUP BY 1, 2
HAVING week_count >= 10 AND week_count > prior_count
