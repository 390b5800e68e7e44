WITH recent AS (
    SELECT nullif(regexp_replace(company, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS spelling,
           timely_response = 'Yes' AS is_timely,
           company_response_to_consumer
               SIMILAR TO '\p{Zs}*Closed with (non-)?monetary relief\p{Zs}*' AS got_relief,
           date_sent_to_company::DATE - date_received::DATE AS days_to_company
    FROM load_export
    WHERE complaint_id IS NOT NULL AND date_received >= DATE '2025-08-06' AND spelling IS NOT NULL
),
named AS (
    SELECT *, coalesce(canonical_name, spelling) AS company_name
    FROM recent LEFT JOIN override_rules ON variant = upper(spelling)
)
SELECT md5(company_name) AS company_key, company_name,
       count(*) AS complaint_count,
       avg((is_timely IS TRUE)::INT) AS timely_response_rate,
       avg((got_relief IS TRUE)::INT) AS relief_rate,
       quantile_cont(days_to_company, 0.5) AS median_days_to_company
FROM named
GROUP BY company_name
