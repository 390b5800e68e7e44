SELECT m.month_start_date, m.year_month, g.product_group, g.display_order,
       count(f.complaint_id) AS complaint_count,
       count(*) FILTER (f.is_timely) / nullif(complaint_count, 0) AS timely_response_rate,
       count(*) FILTER (f.got_relief) / nullif(complaint_count, 0) AS relief_rate
FROM (SELECT DISTINCT month_start_date, year_month FROM dim_date) m
JOIN (
    SELECT DISTINCT product_group, display_order FROM facts WHERE product IS NOT NULL
) g ON true
LEFT JOIN facts f USING (month_start_date, product_group)
GROUP BY 1, 2, 3, 4
