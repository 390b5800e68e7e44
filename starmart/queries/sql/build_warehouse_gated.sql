-- A relation is skipped exactly when one of its ancestors has a blocking failure.
WITH RECURSIVE parents AS (
    SELECT relation, unnest(made_from) AS parent
    FROM (VALUES
        ('stage_complaints', ['raw_complaints']),
        ('dim_company', ['stage_complaints', 'company_overrides']),
        ('dim_product', ['stage_complaints', 'product_groups']),
        ('dim_state', ['jurisdictions']),
        ('fct_complaints', ['stage_complaints', 'dim_company', 'dim_product']),
        ('monthly_trends', ['fct_complaints', 'dim_product', 'dim_date']),
        ('company_scorecard', ['fct_complaints', 'dim_company']),
        ('state_summary', ['fct_complaints', 'dim_product', 'dim_state'])
    ) AS lineage(relation, made_from)
),
ancestors AS (
    SELECT * FROM parents
    UNION
    SELECT a.relation, p.parent FROM ancestors a JOIN parents p ON p.relation = a.parent
),
blocking AS (
    SELECT policy, relation, check_name, subject
    FROM quality_report, (VALUES ('strict'), ('tripwire')) AS policies(policy)
    WHERE status = 'fail' AND (policy = 'strict' OR relation = 'dim_product')
),
failing AS (
    SELECT policy, relation FROM blocking b
    WHERE check_name != 'relationships' OR NOT EXISTS (
        SELECT 1 FROM blocking source
        WHERE source.policy = b.policy AND source.relation = CASE b.subject
            WHEN 'variant_name' THEN 'raw_complaints' WHEN 'state_code' THEN 'jurisdictions' END
    )
),
skipped AS (SELECT policy, a.relation FROM failing f JOIN ancestors a ON a.parent = f.relation)
SELECT policy, relation,
       CASE WHEN [policy, relation] IN (SELECT [policy, relation] FROM skipped) THEN 'skipped'
            WHEN [policy, relation] IN (SELECT [policy, relation] FROM failing) THEN 'failed'
            ELSE 'ok' END AS status,
       if([policy, relation] IN (SELECT [policy, relation] FROM skipped), NULL, row_count)
           AS row_count
FROM relation_sizes, (VALUES ('strict'), ('tripwire')) AS policies(policy)
