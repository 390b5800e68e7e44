SELECT date_day AS as_of_date, company_name, count(*) AS complaint_count,
       avg((is_timely IS TRUE)::INT) AS timely_response_rate,
       avg((got_relief IS TRUE)::INT) AS relief_rate,
       quantile_cont(days_to_company, 0.5) AS median_days_to_company
FROM dim_date JOIN facts ON received_date BETWEEN date_day - 365 AND date_day
WHERE date_day = last_day(date_day) AND date_day >= DATE '2020-12-31' AND company_name IS NOT NULL
GROUP BY ALL
