WITH shapes AS (
    SELECT file_id, count(*) FILTER (NOT is_whole AND NOT is_header) AS broken
    FROM export_records
    WHERE header_ok
    GROUP BY file_id
),
readings AS (
    SELECT file_id, count(*) FILTER (is_good) AS good, count(*) - good AS unreadable
    FROM export_complaints
    GROUP BY file_id
)
SELECT file_id, file_name,
       CASE WHEN body = '' THEN 'empty'
            WHEN broken IS NULL THEN 'bad_header'
            WHEN broken > 0 OR unreadable > 0 THEN 'has_bad_records'
            ELSE 'ok' END AS status,
       coalesce(good, 0) AS good_records,
       coalesce(broken, 0) AS broken_records,
       coalesce(unreadable, 0) AS bad_value_records,
       nullif(min(file_id) OVER (PARTITION BY body), file_id) AS same_as_file_id
FROM export_files LEFT JOIN shapes USING (file_id) LEFT JOIN readings USING (file_id)
