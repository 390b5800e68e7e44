WITH spelled AS (
    SELECT *, nullif(regexp_replace(company, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS spelling
    FROM audited_raw_rows
),
sides AS (
    SELECT true AS is_raw, coalesce(canonical_name, spelling) AS company_name, is_timely, got_relief
    FROM spelled LEFT JOIN override_rules ON variant = upper(spelling)
    UNION ALL
    SELECT false, company_name, is_timely, got_relief FROM audited_facts
)
SELECT company_name,
       count(*) FILTER (is_raw) AS legacy_complaints,
       count(*) FILTER (NOT is_raw) AS star_complaints,
       count(*) FILTER (is_raw AND is_timely) AS legacy_timely,
       count(*) FILTER (NOT is_raw AND is_timely) AS star_timely,
       count(*) FILTER (is_raw AND got_relief) AS legacy_relief,
       count(*) FILTER (NOT is_raw AND got_relief) AS star_relief
FROM sides
GROUP BY company_name
HAVING legacy_complaints != star_complaints
    OR legacy_timely != star_timely
    OR legacy_relief != star_relief
