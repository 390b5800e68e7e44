SELECT * EXCLUDE (fetched_at, record, is_good), fetched_at AT TIME ZONE 'UTC' AS loaded_at
FROM export_complaints
WHERE is_good
