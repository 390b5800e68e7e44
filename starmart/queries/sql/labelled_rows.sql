-- The staged rows of all loads, with their flags, names, group and keys.
SELECT c.*, g.product_group, g.display_order,
       coalesce(o.canonical_name, company_name_raw) AS company_name,
       md5(company_name) AS company_key,
       md5(coalesce(strlen(sub_product) || ':' || sub_product, '-') || c.product) AS product_key,
       is_timely_response = 'Yes' AS is_timely,
       company_response IN ('Closed with monetary relief', 'Closed with non-monetary relief')
           AS got_relief,
       CASE WHEN company_response IS NULL THEN 'no_response'
            WHEN company_response = 'In progress' THEN 'in_progress'
            WHEN starts_with(company_response, 'Closed with monetary') THEN 'monetary_relief'
            WHEN starts_with(company_response, 'Closed with non-monetary') THEN 'nonmonetary_relief'
            WHEN starts_with(company_response, 'Closed with explanation') THEN 'explanation_only'
            ELSE 'other'
       END AS response_bucket,
       sent_to_company_date - received_date AS days_to_company,
       date_trunc('month', received_date)::DATE AS month_start_date
FROM cleaned_rows c
LEFT JOIN override_rules o ON o.variant = upper(c.company_name_raw)
LEFT JOIN product_groups g ON g.product = c.product
WHERE is_staged
