SELECT month_start_date, year_month,
       count(*) FILTER (product_group IN ('Housing', 'Transfers')) AS complaint_count
FROM (SELECT DISTINCT month_start_date, year_month FROM dim_date)
LEFT JOIN facts USING (month_start_date)
GROUP BY ALL
