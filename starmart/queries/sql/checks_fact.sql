SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'fct_complaints', 'unique', 'complaint_id', count(v)
    FROM (SELECT complaint_id AS v FROM fct_complaints GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_complaints', 'accepted_values', 'response_bucket', count(*)
    FROM unaccepted_values WHERE subject = 'response_bucket'
    UNION ALL
    SELECT 'fct_complaints', 'relationships', 'received_date', count(c.received_date)
    FROM fct_complaints c ANTI JOIN dim_date p ON c.received_date = p.date_day
    UNION ALL
    SELECT 'fct_complaints', 'relationships', 'company_key', count(c.company_key)
    FROM fct_complaints c ANTI JOIN dim_company p ON c.company_key = p.company_key
    UNION ALL
    SELECT 'fct_complaints', 'relationships', 'product_key', count(c.product_key)
    FROM fct_complaints c ANTI JOIN dim_product p ON c.product_key = p.product_key
    UNION ALL
    SELECT 'fct_complaints', 'relationships', 'state_code', count(c.state_code)
    FROM fct_complaints c ANTI JOIN dim_state p ON c.state_code = p.state_code
    UNION ALL
    SELECT 'fct_complaints', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            complaint_id, received_date, company_key, product_key, submission_channel,
            response_bucket, is_timely, got_relief
        FROM fct_complaints)
    ) ON COLUMNS(*))
) AS results(relation, check_name, subject, failures)
