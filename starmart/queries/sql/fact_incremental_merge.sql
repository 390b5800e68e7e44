SELECT complaint_id, received_date, company_key, product_key, state_code, submission_channel,
       response_bucket, is_timely, got_relief, days_to_company, company_name, product,
       if(product IS NULL, NULL, sub_product) AS sub_product,
       loaded_at
FROM newest_versions
