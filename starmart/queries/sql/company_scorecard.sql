SELECT company_key, company_name, count(*) AS complaint_count,
       avg((is_timely IS TRUE)::INT) AS timely_response_rate,
       avg((got_relief IS TRUE)::INT) AS relief_rate,
       quantile_cont(days_to_company, 0.5) AS median_days_to_company
FROM facts
WHERE company_name IS NOT NULL AND received_date >= DATE '2025-08-06'
GROUP BY ALL
