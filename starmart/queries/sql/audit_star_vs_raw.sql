SELECT 'legacy_monolith' AS source, count(DISTINCT company) AS companies, count(*) AS complaints,
       sum(is_timely IS TRUE)::BIGINT AS timely_ct, sum(got_relief IS TRUE)::BIGINT AS relief_ct
FROM audited_raw_rows
UNION ALL
SELECT 'star_schema', count(DISTINCT company_name), count(*),
       sum(is_timely IS TRUE)::BIGINT, sum(got_relief IS TRUE)::BIGINT
FROM audited_facts
