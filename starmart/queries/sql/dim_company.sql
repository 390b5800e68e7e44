SELECT company_key, company_name, count(DISTINCT company_name_raw) AS name_variant_count
FROM facts
WHERE company_name IS NOT NULL
GROUP BY ALL
