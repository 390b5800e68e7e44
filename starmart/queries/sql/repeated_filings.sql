SELECT received_date, company_name_raw, product, sub_product, issue, zip_code,
       count(*) AS row_count, count(DISTINCT complaint_id) AS id_count,
       min(complaint_id::BIGINT)::VARCHAR AS first_complaint_id
FROM stage_complaints
GROUP BY ALL
HAVING id_count > 1
