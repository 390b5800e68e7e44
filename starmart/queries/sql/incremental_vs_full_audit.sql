WITH lookback AS (
    SELECT * REPLACE (if(product IS NULL, NULL, sub_product) AS sub_product) FROM ranked_rows
    WHERE NOT is_update OR loaded_at::DATE - received_date <= 30
    QUALIFY precedence = min(precedence) OVER (PARTITION BY complaint_id)
),
compared AS (
    SELECT unnest([
        'received_date', 'state_code', 'submission_channel', 'response_bucket', 'is_timely',
        'got_relief', 'days_to_company', 'company_name', 'product', 'sub_product'
    ]) AS column_name
),
sides AS (
    SELECT f.fact AS full_fact, l.fact AS lookback_fact
    FROM (SELECT complaint_id, to_json(v) AS fact FROM fact_incremental_merge v) f
    LEFT JOIN (SELECT complaint_id, to_json(v) AS fact FROM lookback v) l USING (complaint_id)
)
SELECT column_name,
       count(lookback_fact) FILTER (
           (full_fact ->> column_name) IS NOT DISTINCT FROM (lookback_fact ->> column_name)
       ) AS equal_rows,
       count(lookback_fact) - equal_rows AS differing_rows,
       count(full_fact) - count(lookback_fact) AS missing_rows
FROM compared LEFT JOIN sides ON true
GROUP BY column_name
