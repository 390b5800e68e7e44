WITH rebuilt(month_start_date) AS (VALUES (DATE '2026-06-01'), (DATE '2026-07-01'))
SELECT month_start_date, was_rebuilt, count(*) AS row_count,
       count(DISTINCT complaint_id) AS id_count,
       count(*) FILTER (response_bucket = 'in_progress') AS in_progress_count,
       count(*) FILTER (got_relief) AS relief_count
FROM (
    SELECT *, false AS was_rebuilt FROM facts ANTI JOIN rebuilt USING (month_start_date)
    UNION ALL BY NAME
    SELECT *, true AS was_rebuilt FROM newest_versions SEMI JOIN rebuilt USING (month_start_date)
)
GROUP BY ALL
