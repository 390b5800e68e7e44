SELECT company_name, count(*) AS complaint_count,
       count(*) FILTER (response_bucket = 'in_progress') AS open_count,
       avg((is_timely IS TRUE)::INT) AS timely_response_rate,
       avg((got_relief IS TRUE)::INT) AS relief_rate
FROM update_versions
WHERE is_newest AND company_name IS NOT NULL
GROUP BY company_name
