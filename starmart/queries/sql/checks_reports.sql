SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'monthly_trends', 'unique_combination', 'month_start_date,product_group', count(*)
    FROM (SELECT 1 FROM monthly_trends GROUP BY month_start_date, product_group HAVING count(*) > 1)
    UNION ALL
    SELECT 'company_scorecard', 'unique', 'company_key', count(v)
    FROM (SELECT company_key AS v FROM company_scorecard GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'state_summary', 'unique_combination', 'state_code,product_group', count(*)
    FROM (SELECT 1 FROM state_summary GROUP BY state_code, product_group HAVING count(*) > 1)
    UNION ALL
    SELECT 'monthly_trends', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            month_start_date, year_month, product_group, display_order, complaint_count
        FROM monthly_trends)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'company_scorecard', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            company_key, company_name, complaint_count, timely_response_rate, relief_rate
        FROM company_scorecard)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'state_summary', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            state_code, state_name, jurisdiction_type, product_group, display_order,
            complaint_count, explanation_only_count, in_progress_count,
            nonmonetary_relief_count, monetary_relief_count, other_count, no_response_count
        FROM state_summary)
    ) ON COLUMNS(*))
) AS results(relation, check_name, subject, failures)
