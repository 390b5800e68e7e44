SELECT loaded_at, count(*) AS delivered_rows,
       count(*) - count(complaint_id) AS null_id_rows,
       count(*) FILTER (is_staged) AS staged_rows,
       count(*) FILTER (is_staged AND company_name_raw IS NULL) AS no_company_rows,
       count(*) FILTER (is_staged AND company_response IS NULL) AS no_response_rows,
       count(product) FILTER (is_staged AND product_group IS NULL) AS unmapped_product_rows,
       count(state_code) FILTER (is_staged AND state_name IS NULL) AS unknown_state_rows,
       count(*) FILTER (is_staged AND submission_channel NOT IN (
           'Web', 'Phone', 'Referral', 'Postal mail', 'Fax', 'Email', 'Web Referral'
       )) AS bad_channel_rows
FROM cleaned_rows
LEFT JOIN product_groups USING (product)
LEFT JOIN jurisdictions USING (state_code)
WHERE is_update
GROUP BY loaded_at
