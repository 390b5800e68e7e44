WITH recent AS (SELECT * FROM facts WHERE received_date >= DATE '2026-05-08'),
legend AS (SELECT DISTINCT product_group, display_order FROM recent WHERE product IS NOT NULL),
listed AS (SELECT * FROM recent JOIN legend USING (product_group))
SELECT 'prod' AS target, * FROM relation_sizes
WHERE relation NOT IN ('raw_complaints', 'company_overrides', 'product_groups', 'jurisdictions')
UNION ALL SELECT 'dev', * FROM relation_sizes WHERE relation IN ('dim_date', 'dim_state')
UNION ALL SELECT 'dev', 'stage_complaints', count(*), NULL FROM recent
UNION ALL SELECT 'dev', 'fct_complaints', count(*), NULL FROM recent
UNION ALL SELECT 'dev', 'dim_company', count(DISTINCT company_key), NULL FROM recent
UNION ALL SELECT 'dev', 'dim_product', count(DISTINCT product_key), NULL FROM recent
UNION ALL SELECT 'dev', 'company_scorecard', count(DISTINCT company_key), count(company_key)
FROM recent
UNION ALL SELECT 'dev', 'monthly_trends', 80 * (SELECT count(*) FROM legend), count(*)
FROM listed WHERE received_date <= DATE '2026-08-31'
UNION ALL SELECT 'dev', 'state_summary', (SELECT count(*) FROM legend, jurisdictions), count(*)
FROM listed JOIN jurisdictions USING (state_code)
