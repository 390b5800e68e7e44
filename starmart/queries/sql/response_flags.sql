SELECT complaint_id, received_date, sent_to_company_date, company_response,
       is_timely, got_relief, response_bucket, days_to_company
FROM facts
