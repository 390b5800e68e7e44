SELECT complaint_id, received_date, concat_ws(',',
    if(count(*) OVER (PARTITION BY complaint_id) > 1, 'repeated_id', NULL),
    if(received_date > DATE '2026-08-06', 'future_date', NULL),
    if(company_name IS NULL, 'no_company', NULL),
    if(product IS NULL, 'no_product', NULL),
    if(state_code IS NOT NULL AND state_name IS NULL, 'unknown_state', NULL),
    if(submission_channel IS NULL, 'no_channel', NULL),
    if(is_timely IS NULL, 'no_timely_flag', NULL),
    if(got_relief IS NULL, 'no_relief_flag', NULL)
) AS reasons
FROM facts LEFT JOIN jurisdictions USING (state_code)
QUALIFY reasons != ''
