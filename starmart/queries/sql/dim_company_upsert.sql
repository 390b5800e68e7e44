SELECT company_key, company_name, count(DISTINCT company_name_raw) AS name_variant_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM labelled_rows
WHERE company_name IS NOT NULL
GROUP BY ALL
