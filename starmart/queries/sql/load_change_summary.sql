WITH contents AS (
    SELECT loaded_at, received_date,
           [received_date::VARCHAR, sent_to_company_date::VARCHAR, product, sub_product, issue,
            sub_issue, tags, company_name_raw, state_code, zip_code, submission_channel,
            company_response, company_public_response, is_timely_response] AS content,
           lag(content) OVER (PARTITION BY complaint_id ORDER BY loaded_at) AS earlier
    FROM versions
),
kinds AS (
    SELECT loaded_at, loaded_at::DATE - received_date > 30 AS is_late,
           CASE WHEN earlier IS NULL THEN 'new'
                WHEN earlier IS DISTINCT FROM (content) THEN 'changed'
                ELSE 'unchanged' END AS kind
    FROM contents
),
sizes AS (
    SELECT loaded_at, count(*) AS delivered_rows, count(*) FILTER (NOT is_staged) AS dropped_rows
    FROM cleaned_rows
    GROUP BY loaded_at
)
SELECT loaded_at, delivered_rows, dropped_rows,
       delivered_rows - dropped_rows - count(kind) AS repeated_rows,
       count(*) FILTER (kind = 'new') AS new_rows,
       count(*) FILTER (kind = 'changed') AS changed_rows,
       count(*) FILTER (kind = 'unchanged') AS unchanged_rows,
       count(*) FILTER (kind = 'new' AND is_late) AS late_rows
FROM sizes LEFT JOIN kinds USING (loaded_at)
GROUP BY 1, 2, 3
