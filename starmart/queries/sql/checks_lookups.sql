SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'product_groups', 'unique', 'product', count(v)
    FROM (SELECT product AS v FROM product_groups GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'jurisdictions', 'unique', 'state_code', count(v)
    FROM (SELECT state_code AS v FROM jurisdictions GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'company_overrides', 'unique', 'upper(variant_name)', count(v)
    FROM (SELECT upper(variant_name) AS v FROM company_overrides GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'jurisdictions', 'accepted_values', 'census_region', count(*)
    FROM unaccepted_values WHERE subject = 'census_region'
    UNION ALL
    SELECT 'jurisdictions', 'accepted_values', 'jurisdiction_type', count(*)
    FROM unaccepted_values WHERE subject = 'jurisdiction_type'
    UNION ALL
    SELECT 'company_overrides', 'relationships', 'variant_name', count(c.variant_name)
    FROM company_overrides c ANTI JOIN stage_complaints p ON c.variant_name = p.company_name_raw
    UNION ALL
    SELECT 'product_groups', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            product, product_group
        FROM product_groups)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'jurisdictions', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            state_code, state_name, jurisdiction_type
        FROM jurisdictions)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'company_overrides', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            variant_name, canonical_name
        FROM company_overrides)
    ) ON COLUMNS(*))
) AS results(relation, check_name, subject, failures)
