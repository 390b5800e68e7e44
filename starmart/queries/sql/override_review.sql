SELECT *,
       CASE WHEN distinct_targets > 1 THEN 'conflict'
            WHEN alike_entries > 1 THEN 'repeated'
            WHEN alike_matches = 0 THEN 'unused'
            WHEN exact_matches = 0 THEN 'other_case_only'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT variant_name FROM company_overrides WHERE variant_name IS NOT NULL) v,
LATERAL (
    SELECT count(*) AS alike_entries, count(DISTINCT canonical_name) AS distinct_targets
    FROM company_overrides o WHERE upper(o.variant_name) = upper(v.variant_name)
),
LATERAL (
    SELECT count(*) AS exact_matches FROM stage_complaints WHERE company_name_raw = v.variant_name
),
LATERAL (
    SELECT count(*) AS alike_matches
    FROM stage_complaints WHERE upper(company_name_raw) = upper(v.variant_name)
)
