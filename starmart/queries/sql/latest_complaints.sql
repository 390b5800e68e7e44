SELECT complaint_id, received_date, sent_to_company_date, product, sub_product, issue, sub_issue,
       tags, company_name_raw, state_code, zip_code, submission_channel, company_response,
       company_public_response, is_timely_response, loaded_at,
       count(*) OVER (PARTITION BY complaint_id) AS version_count,
       min(loaded_at) OVER (PARTITION BY complaint_id) AS first_loaded_at
FROM versions
QUALIFY precedence = 1
