SELECT date_day, g.product_group, is_weekend, count(f.complaint_id) AS complaint_count,
       (sum(complaint_count) OVER (by_day ROWS 6 PRECEDING))::BIGINT AS count_7_days,
       (sum(complaint_count) OVER (by_day ROWS 27 PRECEDING))::BIGINT AS count_28_days
FROM dim_date
JOIN (SELECT DISTINCT product_group FROM facts) g ON g.product_group IS NOT NULL
LEFT JOIN facts f ON f.received_date = date_day AND f.product_group = g.product_group
GROUP BY 1, 2, 3
WINDOW by_day AS (PARTITION BY g.product_group ORDER BY date_day)
