WITH profiled AS (
    SELECT unnest([
        'product', 'sub_product', 'issue', 'sub_issue', 'tags', 'company', 'state', 'zip_code',
        'submitted_via', 'company_response_to_consumer', 'company_public_response',
        'timely_response'
    ]) AS column_name
),
counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        SELECT * EXCLUDE (complaint_id, date_received, date_sent_to_company, loaded_at)
        FROM raw_complaints
    )
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, row_count,
       row_count - coalesce(sum(n), 0)::BIGINT AS null_rows,
       sum(if(regexp_full_match(value, '\p{Zs}*'), n, 0))::BIGINT AS blank_rows,
       sum(if(regexp_matches(value, '^\p{Zs}|\p{Zs}$|^$'), n, 0))::BIGINT - blank_rows
           AS padded_rows,
       count(value) AS distinct_values,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) AS top_value,
       max(n) AS top_rows
FROM profiled
JOIN (SELECT count(*) AS row_count FROM raw_complaints) ON true
LEFT JOIN counts USING (column_name)
GROUP BY 1, 2
