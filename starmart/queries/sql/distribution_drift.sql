WITH compared AS (
    SELECT unnest([
        'product', 'issue', 'company_name_raw', 'state_code', 'submission_channel',
        'company_response'
    ]) AS column_name
),
counts AS (
    SELECT column_name, value,
           count(*) FILTER (received_date >= DATE '2026-05-08') AS recent,
           count(*) - recent AS baseline,
           recent / nullif(sum(recent) OVER (PARTITION BY column_name), 0) AS recent_share,
           baseline / nullif(sum(baseline) OVER (PARTITION BY column_name), 0) AS baseline_share
    FROM stage_complaints
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        product, issue, company_name_raw, state_code, submission_channel, company_response
    ))
    WHERE received_date BETWEEN DATE '2025-05-08' AND DATE '2026-08-06'
    GROUP BY column_name, value
)
SELECT column_name,
       coalesce(sum(recent), 0)::BIGINT AS recent_rows,
       coalesce(sum(baseline), 0)::BIGINT AS baseline_rows,
       count(*) FILTER (baseline = 0) AS new_values,
       count(*) FILTER (recent = 0) AS vanished_values,
       fsum(abs(recent_share - baseline_share)) / 2 AS distance,
       if(distance <= 0.1, 'pass', 'fail') AS status
FROM compared LEFT JOIN counts USING (column_name)
GROUP BY column_name
