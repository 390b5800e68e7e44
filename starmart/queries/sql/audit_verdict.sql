WITH figures AS (
    SELECT * FROM audit_star_vs_raw
    UNPIVOT INCLUDE NULLS (total FOR metric IN (companies, complaints, timely_ct, relief_ct))
),
merges AS (
    SELECT count(DISTINCT company_name_raw) - count(DISTINCT company_name) AS merged
    FROM audited_facts
)
SELECT metric,
       coalesce(max(total) FILTER (source = 'legacy_monolith'), 0) AS legacy_value,
       coalesce(max(total) FILTER (source = 'star_schema'), 0) AS star_value,
       legacy_value - star_value AS difference,
       if(metric = 'companies', max(merged), 0) AS expected_difference,
       if(difference = expected_difference, 'pass', 'fail') AS status
FROM figures, merges
GROUP BY metric
