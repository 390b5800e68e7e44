-- Each relation's rows and, for a report, the complaints that it shows.
SELECT 'raw_complaints' AS relation, count(*) AS row_count, NULL::BIGINT AS complaint_total
FROM raw_complaints
UNION ALL SELECT 'company_overrides', count(*), NULL FROM company_overrides
UNION ALL SELECT 'product_groups', count(*), NULL FROM product_groups
UNION ALL SELECT 'jurisdictions', count(*), NULL FROM jurisdictions
UNION ALL SELECT 'stage_complaints', count(*), NULL FROM stage_complaints
UNION ALL SELECT 'dim_company', count(*), NULL FROM dim_company
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_state', count(*), NULL FROM dim_state
UNION ALL SELECT 'fct_complaints', count(*), NULL FROM fct_complaints
UNION ALL SELECT 'monthly_trends', count(*), coalesce(sum(complaint_count), 0)::BIGINT
FROM monthly_trends
UNION ALL SELECT 'company_scorecard', count(*), coalesce(sum(complaint_count), 0)::BIGINT
FROM company_scorecard
UNION ALL SELECT 'state_summary', count(*), coalesce(sum(complaint_count), 0)::BIGINT
FROM state_summary
