-- One canonical name for each upper-cased variant.
SELECT upper(variant_name) AS variant, min(canonical_name) AS canonical_name
FROM company_overrides
WHERE variant_name IS NOT NULL AND canonical_name IS NOT NULL
GROUP BY ALL
