SELECT foreign_key, orphan_value, count(*) AS row_count,
       min(received_date) AS first_received, max(received_date) AS last_received
FROM (
    SELECT 'received_date', received_date::VARCHAR, received_date
    FROM facts ANTI JOIN dim_date ON date_day = received_date
    UNION ALL
    SELECT 'company_key', company_key, received_date
    FROM facts ANTI JOIN dim_company USING (company_key)
    UNION ALL
    SELECT 'product_key', product_key, received_date
    FROM facts ANTI JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'state_code', state_code, received_date
    FROM facts ANTI JOIN dim_state USING (state_code)
) AS unmatched(foreign_key, orphan_value, received_date)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
