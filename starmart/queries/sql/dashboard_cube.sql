SELECT grouping(year_number, product_group, census_region, submission_channel)::INT AS total_level,
       year_number, product_group, census_region, submission_channel,
       count(*) AS complaint_count, count(DISTINCT company_name) AS company_count,
       avg((is_timely IS TRUE)::INT) AS timely_response_rate,
       avg((got_relief IS TRUE)::INT) AS relief_rate
FROM (SELECT *, year(received_date) AS year_number FROM facts)
LEFT JOIN jurisdictions USING (state_code)
GROUP BY CUBE (year_number, product_group, census_region, submission_channel)
HAVING complaint_count > 0
