SELECT j.*, g.*,
       count(f.complaint_id) AS complaint_count,
       (complaint_count * 20000000 + abs(population)) // nullif(2 * population::BIGINT, 0) / 100
           AS complaints_per_100k,
       count(*) FILTER (response_bucket = 'explanation_only') AS explanation_only_count,
       count(*) FILTER (response_bucket = 'in_progress') AS in_progress_count,
       count(*) FILTER (response_bucket = 'nonmonetary_relief') AS nonmonetary_relief_count,
       count(*) FILTER (response_bucket = 'monetary_relief') AS monetary_relief_count,
       count(*) FILTER (response_bucket = 'other') AS other_count,
       count(*) FILTER (response_bucket = 'no_response') AS no_response_count
FROM jurisdictions j
JOIN (SELECT DISTINCT product_group, display_order FROM dim_product) g ON true
LEFT JOIN facts f USING (state_code, product_group)
GROUP BY 1, 2, 3, 4, 5, 6, 7
