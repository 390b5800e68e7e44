SELECT * EXCLUDE (file_id, fetched_at, record, is_good),
       TIMESTAMP '2026-08-06 22:00:00' AS loaded_at
FROM export_complaints
WHERE is_good
