-- A walk with more hops than there are overrides has run into a loop.
WITH RECURSIVE bound AS (SELECT count(*) AS longest FROM company_overrides),
walk AS (
    SELECT company_name_raw, complaint_count, company_name_raw AS name, 0 AS steps FROM spellings
    UNION ALL
    SELECT company_name_raw, complaint_count, canonical_name, steps + 1
    FROM walk JOIN override_rules ON variant = upper(name) AND canonical_name != name, bound
    WHERE steps <= longest
)
SELECT company_name_raw, complaint_count,
       if(max(steps) > longest, NULL, arg_max(name, steps)) AS final_name,
       if(max(steps) > longest, NULL, max(steps)) AS hops,
       max(steps) > longest AS in_loop
FROM walk, bound
GROUP BY company_name_raw, complaint_count, longest
