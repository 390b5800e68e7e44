SELECT 'company_overrides' AS lookup_name,
       nullif(variant_name, '') AS lookup_key, nullif(canonical_name, '') AS lookup_value
FROM company_overrides
UNION ALL BY NAME
SELECT 'product_groups' AS lookup_name,
       nullif(product, '') AS lookup_key, nullif(product_group, '') AS lookup_value, display_order
FROM product_groups
UNION ALL BY NAME
SELECT 'jurisdictions' AS lookup_name,
       nullif(state_code, '') AS lookup_key, nullif(state_name, '') AS lookup_value,
       nullif(census_region, '') AS census_region,
       nullif(jurisdiction_type, '') AS jurisdiction_type, population
FROM jurisdictions
