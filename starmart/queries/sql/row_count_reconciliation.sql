WITH grouped AS (
    SELECT * FROM facts LEFT JOIN jurisdictions USING (state_code) WHERE product_group IS NOT NULL
)
SELECT 'raw' AS measure, count(*) AS row_count FROM raw_complaints
UNION ALL SELECT 'null_id', count(*) FROM raw_complaints WHERE complaint_id IS NULL
UNION ALL SELECT 'undated_or_early', count(complaint_id)
FROM cleaned_rows WHERE NOT is_update AND NOT is_staged
UNION ALL SELECT 'staged', count(*) FROM stage_complaints
UNION ALL SELECT 'fact', count(*) FROM facts
UNION ALL SELECT 'no_group', count(*) FROM facts WHERE product_group IS NULL
UNION ALL SELECT 'after_calendar', count(*) FROM grouped WHERE received_date > DATE '2026-08-31'
UNION ALL SELECT 'in_trends', count(*) FROM grouped WHERE received_date <= DATE '2026-08-31'
UNION ALL SELECT 'no_state', count(*) FROM grouped WHERE state_code IS NULL
UNION ALL SELECT 'unknown_state', count(state_code) FROM grouped WHERE state_name IS NULL
UNION ALL SELECT 'in_state_summary', count(state_name) FROM grouped
