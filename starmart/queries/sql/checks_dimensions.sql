SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'dim_company', 'unique', 'company_key', count(v)
    FROM (SELECT company_key AS v FROM dim_company GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_company', 'unique', 'company_name', count(v)
    FROM (SELECT company_name AS v FROM dim_company GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_date', 'unique', 'date_day', count(v)
    FROM (SELECT date_day AS v FROM dim_date GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_product', 'unique', 'product_key', count(v)
    FROM (SELECT product_key AS v FROM dim_product GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_product', 'unique_combination', 'product,sub_product', count(*)
    FROM (SELECT 1 FROM dim_product GROUP BY product, sub_product HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_state', 'unique', 'state_code', count(v)
    FROM (SELECT state_code AS v FROM dim_state GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_company', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            company_key, company_name, name_variant_count
        FROM dim_company)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_date', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            date_day, year_month, is_weekend
        FROM dim_date)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_product', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            product_key, product, product_group, display_order
        FROM dim_product)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_state', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            state_code, state_name, jurisdiction_type, is_unpopulated
        FROM dim_state)
    ) ON COLUMNS(*))
) AS results(relation, check_name, subject, failures)
