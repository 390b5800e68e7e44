SELECT date_day, year_number, month_number, month_start_date, quarter_start_date, year_month,
       is_weekend, count(complaint_id) AS complaint_count,
       count(*) FILTER (is_timely) / nullif(complaint_count, 0) AS timely_response_rate,
       count(*) FILTER (got_relief) / nullif(complaint_count, 0) AS relief_rate
FROM dim_date LEFT JOIN response_flags ON received_date = date_day
GROUP BY 1, 2, 3, 4, 5, 6, 7
